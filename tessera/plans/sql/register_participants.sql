WITH stored AS (SELECT coalesce(max(participant_id), 0) AS top FROM participant WHERE NOT (year(registered_at) = 2026) OR registered_at IS NULL),
batch AS (SELECT participant_id, registered_at FROM participant WHERE year(registered_at) = 2026)
SELECT b.participant_id AS old_id,
       CAST((SELECT top FROM stored) + row_number() OVER (ORDER BY b.registered_at, b.participant_id) AS BIGINT) AS new_id
FROM batch b
