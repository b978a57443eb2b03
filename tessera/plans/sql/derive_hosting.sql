WITH RECURSIVE ordered AS (
  SELECT conference_id, venue_id, start_date, end_date,
         row_number() OVER (PARTITION BY venue_id ORDER BY conference_id) AS rn
  FROM conference WHERE end_date >= start_date
), walk AS (
  SELECT venue_id, rn, conference_id, true AS linked, end_date AS latest FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.venue_id, o.rn, o.conference_id, o.start_date > w.latest,
         CASE WHEN o.start_date > w.latest THEN greatest(w.latest, o.end_date) ELSE w.latest END
  FROM walk w JOIN ordered o ON o.venue_id = w.venue_id AND o.rn = w.rn + 1
)
SELECT conference_id, venue_id, linked FROM walk
UNION ALL
SELECT conference_id, venue_id, false FROM conference WHERE NOT (end_date >= start_date)
