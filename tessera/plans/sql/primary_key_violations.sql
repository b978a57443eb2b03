WITH k AS (
  SELECT 'venue' AS table_name, CAST(venue_id AS VARCHAR) AS row_key FROM venue
  UNION ALL SELECT 'coordinator', CAST(coordinator_id AS VARCHAR) FROM coordinator
  UNION ALL SELECT 'participant', CAST(participant_id AS VARCHAR) FROM participant
  UNION ALL SELECT 'organizer', CAST(organizer_id AS VARCHAR) FROM organizer
  UNION ALL SELECT 'funder', funder FROM funder
  UNION ALL SELECT 'conference', CAST(conference_id AS VARCHAR) FROM conference
  UNION ALL SELECT 'conf_session', CAST(session_id AS VARCHAR) FROM conf_session
  UNION ALL SELECT 'talk', CAST(talk_id AS VARCHAR) FROM talk
  UNION ALL SELECT 'extra', CAST(extra_id AS VARCHAR) FROM extra
  UNION ALL SELECT 'admission', CAST(session_id AS VARCHAR) || '|' || CAST(participant_id AS VARCHAR) FROM admission
  UNION ALL SELECT 'management', CAST(conference_id AS VARCHAR) || '|' || CAST(organizer_id AS VARCHAR) FROM management
  UNION ALL SELECT 'hosting', CAST(conference_id AS VARCHAR) || '|' || CAST(venue_id AS VARCHAR) FROM hosting
)
SELECT table_name, row_key, CAST(count(*) AS BIGINT) AS rows FROM k GROUP BY table_name, row_key HAVING count(*) > 1
