WITH pairs AS (SELECT DISTINCT conference_id, organizer_id FROM management),
t AS (SELECT conference_id, organizer_id, count(*) OVER (PARTITION BY conference_id) - 1 AS peers FROM pairs)
SELECT conference_id, organizer_id, CAST(peers AS BIGINT) AS peers FROM t WHERE peers >= 3
