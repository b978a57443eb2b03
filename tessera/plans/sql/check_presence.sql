WITH days AS (
  SELECT DISTINCT a.participant_id, s.conference_id, s.session_date
  FROM admission a JOIN conf_session s ON a.session_id = s.session_id
), probes AS (
  SELECT participant_id, conference_id, session_date AS probe_date FROM days
  UNION
  SELECT participant_id, conference_id, CAST(session_date + INTERVAL 1 DAY AS DATE) FROM days
)
SELECT p.participant_id, p.conference_id, p.probe_date,
       d.participant_id IS NOT NULL AS present,
       'Participant ' || CAST(p.participant_id AS VARCHAR)
         || CASE WHEN d.participant_id IS NOT NULL THEN ' is registered at conference ' ELSE ' is not registered at conference ' END
         || CAST(p.conference_id AS VARCHAR) || ' on ' || strftime(p.probe_date, '%Y-%m-%d') AS message
FROM probes p
LEFT JOIN days d
  ON d.participant_id = p.participant_id AND d.conference_id = p.conference_id AND d.session_date = p.probe_date
