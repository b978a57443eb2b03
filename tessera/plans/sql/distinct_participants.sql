SELECT c.conference_id, CAST(coalesce(p.n, 0) AS BIGINT) AS participants
FROM conference c
LEFT JOIN (
  SELECT s.conference_id, count(DISTINCT a.participant_id) AS n
  FROM admission a JOIN conf_session s ON a.session_id = s.session_id
  GROUP BY s.conference_id
) p ON p.conference_id = c.conference_id
