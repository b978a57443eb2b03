WITH pairs AS (
  SELECT DISTINCT conference_id, organizer_id FROM management
  WHERE conference_id IN (SELECT conference_id FROM conference)
    AND organizer_id IN (SELECT organizer_id FROM organizer)
)
SELECT conference_id, organizer_id,
       CAST(count(*) OVER (PARTITION BY conference_id) AS BIGINT) AS team_size
FROM pairs
