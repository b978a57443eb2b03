WITH m AS (SELECT participant_id AS old, participant_id + 1000000000000 AS new FROM participant WHERE participant_id % 10 = 3),
ok AS (SELECT old, new, new NOT IN (SELECT participant_id FROM participant) AS updated FROM m),
n AS (SELECT participant_id, count(*) AS c FROM admission GROUP BY participant_id)
SELECT ok.old AS participant_id, ok.new AS new_id, ok.updated,
       CAST(CASE WHEN ok.updated THEN coalesce(n.c, 0) ELSE 0 END AS BIGINT) AS rewritten_admissions
FROM ok LEFT JOIN n ON n.participant_id = ok.old
