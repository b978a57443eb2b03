WITH req AS (SELECT conference_id FROM conference WHERE conference_id % 10 = 3),
b AS (
  SELECT conference_id, 'management' AS t FROM management
  UNION SELECT s.conference_id, 'talk' FROM talk x JOIN conf_session s USING (session_id)
  UNION SELECT s.conference_id, 'extra' FROM extra x JOIN conf_session s USING (session_id)
  UNION SELECT s.conference_id, 'admission' FROM admission x JOIN conf_session s USING (session_id)
), g AS (SELECT conference_id, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY conference_id)
SELECT r.conference_id, g.conference_id IS NULL AS deleted, coalesce(g.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by,
       CAST(CASE WHEN g.conference_id IS NULL THEN (SELECT count(*) FROM conf_session s WHERE s.conference_id = r.conference_id) ELSE 0 END AS BIGINT) AS removed_sessions,
       CAST(CASE WHEN g.conference_id IS NULL THEN (SELECT count(*) FROM hosting h WHERE h.conference_id = r.conference_id) ELSE 0 END AS BIGINT) AS removed_hosting
FROM req r LEFT JOIN g ON g.conference_id = r.conference_id
