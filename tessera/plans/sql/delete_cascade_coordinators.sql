WITH b AS (
  SELECT session_id, 'talk' AS t FROM talk
  UNION SELECT session_id, 'extra' FROM extra
  UNION SELECT session_id, 'admission' FROM admission
), per_coord AS (
  SELECT s.coordinator_id, list_sort(list(DISTINCT b.t)) AS blocked_by
  FROM conf_session s JOIN b ON b.session_id = s.session_id GROUP BY s.coordinator_id
), n AS (SELECT coordinator_id, count(*) AS sessions FROM conf_session GROUP BY coordinator_id)
SELECT k.coordinator_id, p.coordinator_id IS NULL AS deleted,
       coalesce(p.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by,
       CAST(CASE WHEN p.coordinator_id IS NULL THEN coalesce(n.sessions, 0) ELSE 0 END AS BIGINT) AS removed_sessions
FROM coordinator k LEFT JOIN per_coord p ON p.coordinator_id = k.coordinator_id LEFT JOIN n ON n.coordinator_id = k.coordinator_id
