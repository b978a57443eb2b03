SELECT s.conference_id, s.session_date AS day,
       CAST(count(DISTINCT a.participant_id) AS BIGINT) AS participants,
       CAST(count(DISTINCT a.session_id) AS BIGINT) AS sessions
FROM admission a JOIN conf_session s ON a.session_id = s.session_id
GROUP BY s.conference_id, s.session_date
