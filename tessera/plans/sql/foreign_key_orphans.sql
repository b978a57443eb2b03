WITH refs AS (
  SELECT 'conference' AS child_table, 'venue_id' AS child_column, venue_id AS id, venue_id NOT IN (SELECT venue_id FROM venue) AS missing FROM conference
  UNION ALL SELECT 'hosting', 'venue_id', venue_id, venue_id NOT IN (SELECT venue_id FROM venue) FROM hosting
  UNION ALL SELECT 'conf_session', 'conference_id', conference_id, conference_id NOT IN (SELECT conference_id FROM conference) FROM conf_session
  UNION ALL SELECT 'management', 'conference_id', conference_id, conference_id NOT IN (SELECT conference_id FROM conference) FROM management
  UNION ALL SELECT 'hosting', 'conference_id', conference_id, conference_id NOT IN (SELECT conference_id FROM conference) FROM hosting
  UNION ALL SELECT 'conf_session', 'coordinator_id', coordinator_id, coordinator_id NOT IN (SELECT coordinator_id FROM coordinator) FROM conf_session
  UNION ALL SELECT 'talk', 'session_id', session_id, session_id NOT IN (SELECT session_id FROM conf_session) FROM talk
  UNION ALL SELECT 'extra', 'session_id', session_id, session_id NOT IN (SELECT session_id FROM conf_session) FROM extra
  UNION ALL SELECT 'admission', 'session_id', session_id, session_id NOT IN (SELECT session_id FROM conf_session) FROM admission
  UNION ALL SELECT 'admission', 'participant_id', participant_id, participant_id NOT IN (SELECT participant_id FROM participant) FROM admission
  UNION ALL SELECT 'management', 'organizer_id', organizer_id, organizer_id NOT IN (SELECT organizer_id FROM organizer) FROM management
)
SELECT child_table, child_column, id AS missing_id, CAST(count(*) AS BIGINT) AS rows
FROM refs WHERE id IS NOT NULL AND missing
GROUP BY child_table, child_column, id
