SELECT k.coordinator_id,
       CAST(count(s.session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT s.conference_id) AS BIGINT) AS conferences,
       min(s.session_date) AS first_day,
       max(s.session_date) AS last_day
FROM coordinator k LEFT JOIN conf_session s ON s.coordinator_id = k.coordinator_id
GROUP BY k.coordinator_id
