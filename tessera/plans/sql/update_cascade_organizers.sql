WITH m AS (SELECT organizer_id AS old, organizer_id + 1000000000000 AS new FROM organizer WHERE organizer_id % 10 = 3),
ok AS (
  SELECT old, new, new NOT IN (SELECT organizer_id FROM organizer)
                   AND (SELECT count(*) FROM m m2 WHERE m2.new = m.new) = 1 AS updated FROM m
)
SELECT old AS organizer_id, new AS new_id, updated,
       CAST(CASE WHEN updated THEN (SELECT count(*) FROM management g WHERE g.organizer_id = ok.old) ELSE 0 END AS BIGINT) AS rewritten_management
FROM ok
