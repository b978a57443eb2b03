WITH entries AS (
  SELECT u.e.participant_id AS participant_id
  FROM (SELECT unnest(feedback) AS e FROM talk) u
)
SELECT p.participant_id, CAST(coalesce(x.n, 0) AS BIGINT) AS num_feedback
FROM participant p
LEFT JOIN (SELECT participant_id, count(*) AS n FROM entries WHERE participant_id IS NOT NULL GROUP BY participant_id) x
  ON x.participant_id = p.participant_id
