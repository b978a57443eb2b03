SELECT c.conference_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE s.session_date = c.start_date) AS BIGINT) AS opening_sessions
FROM conference c JOIN conf_session s ON s.conference_id = c.conference_id
WHERE EXISTS (SELECT 1 FROM hosting h WHERE h.conference_id = c.conference_id AND h.venue_id = c.venue_id)
GROUP BY c.conference_id
HAVING count(*) >= 2 AND count(*) FILTER (WHERE s.session_date = c.start_date) >= 1
