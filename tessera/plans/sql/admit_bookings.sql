WITH RECURSIVE ordered AS (
  SELECT conference_id, venue_id, start_date, end_date,
         row_number() OVER (PARTITION BY venue_id ORDER BY conference_id) AS rn
  FROM conference WHERE end_date >= start_date
), walk AS (
  SELECT venue_id, rn, conference_id, true AS accepted,
         [{'s': start_date, 'e': end_date}] AS taken
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.venue_id, o.rn, o.conference_id,
         len(list_filter(w.taken, lambda x: x.s <= o.end_date AND x.e >= o.start_date)) = 0,
         CASE WHEN len(list_filter(w.taken, lambda x: x.s <= o.end_date AND x.e >= o.start_date)) = 0
              THEN list_append(w.taken, {'s': o.start_date, 'e': o.end_date}) ELSE w.taken END
  FROM walk w JOIN ordered o ON o.venue_id = w.venue_id AND o.rn = w.rn + 1
)
SELECT conference_id, accepted, CASE WHEN accepted THEN NULL ELSE 'venue_taken' END AS rule FROM walk
UNION ALL
SELECT conference_id, false, 'invalid_interval' FROM conference WHERE NOT (end_date >= start_date)
