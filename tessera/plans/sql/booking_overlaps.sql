WITH v AS (SELECT conference_id, venue_id, start_date, end_date FROM conference WHERE end_date >= start_date)
SELECT a.conference_id, a.venue_id, CAST(count(*) AS BIGINT) AS clashes
FROM v a JOIN v b ON a.venue_id = b.venue_id AND a.conference_id <> b.conference_id
  AND a.start_date <= b.end_date AND a.end_date >= b.start_date
GROUP BY a.conference_id, a.venue_id
