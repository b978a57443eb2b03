WITH c AS (
  SELECT conference_id, venue_id, start_date, end_date FROM conference
  WHERE end_date >= start_date AND venue_id IN (SELECT venue_id FROM venue)
), days AS (
  SELECT venue_id, d, count(*) AS n
  FROM (SELECT venue_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d FROM c)
  GROUP BY venue_id, d
), per AS (
  SELECT venue_id, count(*) AS booked_days, count(*) FILTER (WHERE n >= 2) AS clash_days FROM days GROUP BY venue_id
), cnt AS (SELECT venue_id, count(*) AS conferences FROM c GROUP BY venue_id)
SELECT v.venue_id, CAST(coalesce(cnt.conferences, 0) AS BIGINT) AS conferences,
       CAST(coalesce(per.booked_days, 0) AS BIGINT) AS booked_days, CAST(coalesce(per.clash_days, 0) AS BIGINT) AS clash_days
FROM venue v LEFT JOIN cnt ON cnt.venue_id = v.venue_id LEFT JOIN per ON per.venue_id = v.venue_id
