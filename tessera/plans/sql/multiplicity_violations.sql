SELECT 'conference' AS parent_table, conference_id AS parent_id, 'conf_session' AS child_table
FROM conference c WHERE NOT EXISTS (SELECT 1 FROM conf_session s WHERE s.conference_id = c.conference_id)
UNION ALL
SELECT 'conf_session', session_id, 'talk'
FROM conf_session s WHERE NOT EXISTS (SELECT 1 FROM talk t WHERE t.session_id = s.session_id)
UNION ALL
SELECT 'coordinator', coordinator_id, 'conf_session'
FROM coordinator k WHERE NOT EXISTS (SELECT 1 FROM conf_session s WHERE s.coordinator_id = k.coordinator_id)
