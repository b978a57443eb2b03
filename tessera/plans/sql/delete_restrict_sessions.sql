WITH b AS (
  SELECT session_id, 'talk' AS t FROM talk
  UNION SELECT session_id, 'extra' FROM extra
  UNION SELECT session_id, 'admission' FROM admission
), g AS (SELECT session_id, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY session_id)
SELECT s.session_id, g.session_id IS NULL AS deleted, coalesce(g.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by
FROM conf_session s LEFT JOIN g ON g.session_id = s.session_id
