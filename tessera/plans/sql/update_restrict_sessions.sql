WITH m AS (SELECT session_id AS old, session_id + 1000000000000 AS new FROM conf_session WHERE session_id % 100 = 1),
b AS (
  SELECT old, 'talk' AS t FROM m WHERE old IN (SELECT session_id FROM talk)
  UNION SELECT old, 'extra' FROM m WHERE old IN (SELECT session_id FROM extra)
  UNION SELECT old, 'admission' FROM m WHERE old IN (SELECT session_id FROM admission)
  UNION SELECT old, 'conf_session' FROM m WHERE new IN (SELECT session_id FROM conf_session)
), g AS (SELECT old, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY old)
SELECT m.old AS session_id, m.new AS new_id, g.old IS NULL AS updated, coalesce(g.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by
FROM m LEFT JOIN g ON g.old = m.old
