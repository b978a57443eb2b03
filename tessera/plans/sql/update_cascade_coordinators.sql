WITH m AS (SELECT coordinator_id AS old, coordinator_id + 1000000000000 AS new FROM coordinator WHERE coordinator_id % 10 = 5),
ok AS (SELECT old, new, new NOT IN (SELECT coordinator_id FROM coordinator) AS updated FROM m),
n AS (SELECT coordinator_id, count(*) AS c FROM conf_session GROUP BY coordinator_id)
SELECT ok.old AS coordinator_id, ok.new AS new_id, ok.updated,
       CAST(CASE WHEN ok.updated THEN coalesce(n.c, 0) ELSE 0 END AS BIGINT) AS rewritten_sessions
FROM ok LEFT JOIN n ON n.coordinator_id = ok.old
