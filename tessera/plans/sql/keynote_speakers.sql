SELECT s.conference_id, a.participant_id, CAST(count(DISTINCT a.session_id) AS BIGINT) AS keynote_sessions
FROM admission a JOIN conf_session s ON a.session_id = s.session_id
WHERE replace(lower(trim(nfc_normalize(a.is_keynote))), 'ì', 'i') IN ('si', 's')
GROUP BY s.conference_id, a.participant_id
