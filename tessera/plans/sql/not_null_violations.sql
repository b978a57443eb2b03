WITH n AS (
  SELECT 'venue' AS table_name, CAST(venue_id AS VARCHAR) AS row_key, c AS column_name
  FROM (SELECT venue_id, unnest([CASE WHEN venue_id IS NULL THEN 'venue_id' END, CASE WHEN street IS NULL THEN 'street' END,
                                 CASE WHEN street_no IS NULL THEN 'street_no' END, CASE WHEN city IS NULL THEN 'city' END]) AS c FROM venue)
  UNION ALL
  SELECT 'coordinator', CAST(coordinator_id AS VARCHAR), c
  FROM (SELECT coordinator_id, unnest([CASE WHEN coordinator_id IS NULL THEN 'coordinator_id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
                                       CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN birth_date IS NULL THEN 'birth_date' END]) AS c FROM coordinator)
  UNION ALL
  SELECT 'participant', CAST(participant_id AS VARCHAR), c
  FROM (SELECT participant_id, unnest([CASE WHEN participant_id IS NULL THEN 'participant_id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
                                       CASE WHEN street_no IS NULL THEN 'street_no' END, CASE WHEN last_name IS NULL THEN 'last_name' END]) AS c FROM participant)
  UNION ALL
  SELECT 'organizer', CAST(organizer_id AS VARCHAR), c
  FROM (SELECT organizer_id, unnest([CASE WHEN organizer_id IS NULL THEN 'organizer_id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
                                     CASE WHEN street_no IS NULL THEN 'street_no' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
                                     CASE WHEN committee_id IS NULL THEN 'committee_id' END]) AS c FROM organizer)
  UNION ALL
  SELECT 'funder', funder, c FROM (SELECT funder, unnest([CASE WHEN funder IS NULL THEN 'funder' END]) AS c FROM funder)
  UNION ALL
  SELECT 'conference', CAST(conference_id AS VARCHAR), c
  FROM (SELECT conference_id, unnest([CASE WHEN conference_id IS NULL THEN 'conference_id' END, CASE WHEN description IS NULL THEN 'description' END,
                                      CASE WHEN funder IS NULL THEN 'funder' END, CASE WHEN cost IS NULL THEN 'cost' END,
                                      CASE WHEN start_date IS NULL THEN 'start_date' END, CASE WHEN end_date IS NULL THEN 'end_date' END,
                                      CASE WHEN venue_id IS NULL THEN 'venue_id' END]) AS c FROM conference)
  UNION ALL
  SELECT 'conf_session', CAST(session_id AS VARCHAR), c
  FROM (SELECT session_id, unnest([CASE WHEN session_id IS NULL THEN 'session_id' END, CASE WHEN session_date IS NULL THEN 'session_date' END,
                                   CASE WHEN start_time IS NULL THEN 'start_time' END, CASE WHEN conference_id IS NULL THEN 'conference_id' END,
                                   CASE WHEN coordinator_id IS NULL THEN 'coordinator_id' END]) AS c FROM conf_session)
  UNION ALL
  SELECT 'talk', CAST(talk_id AS VARCHAR), c
  FROM (SELECT talk_id, unnest([CASE WHEN talk_id IS NULL THEN 'talk_id' END, CASE WHEN abstract IS NULL THEN 'abstract' END,
                                CASE WHEN session_id IS NULL THEN 'session_id' END]) AS c FROM talk)
  UNION ALL
  SELECT 'extra', CAST(extra_id AS VARCHAR), c
  FROM (SELECT extra_id, unnest([CASE WHEN extra_id IS NULL THEN 'extra_id' END, CASE WHEN session_id IS NULL THEN 'session_id' END,
                                 CASE WHEN description IS NULL THEN 'description' END]) AS c FROM extra)
  UNION ALL
  SELECT 'admission', CAST(session_id AS VARCHAR) || '|' || CAST(participant_id AS VARCHAR), c
  FROM (SELECT session_id, participant_id, unnest([CASE WHEN session_id IS NULL THEN 'session_id' END, CASE WHEN participant_id IS NULL THEN 'participant_id' END,
                                                   CASE WHEN is_special IS NULL THEN 'is_special' END, CASE WHEN is_keynote IS NULL THEN 'is_keynote' END]) AS c FROM admission)
  UNION ALL
  SELECT 'management', CAST(conference_id AS VARCHAR) || '|' || CAST(organizer_id AS VARCHAR), c
  FROM (SELECT conference_id, organizer_id, unnest([CASE WHEN conference_id IS NULL THEN 'conference_id' END, CASE WHEN organizer_id IS NULL THEN 'organizer_id' END]) AS c FROM management)
  UNION ALL
  SELECT 'hosting', CAST(conference_id AS VARCHAR) || '|' || CAST(venue_id AS VARCHAR), c
  FROM (SELECT conference_id, venue_id, unnest([CASE WHEN conference_id IS NULL THEN 'conference_id' END, CASE WHEN venue_id IS NULL THEN 'venue_id' END]) AS c FROM hosting)
)
SELECT table_name, row_key, column_name, CAST(count(*) AS BIGINT) AS rows
FROM n WHERE column_name IS NOT NULL
GROUP BY table_name, row_key, column_name
