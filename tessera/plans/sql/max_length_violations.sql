WITH v AS (
  SELECT 'venue' AS table_name, CAST(venue_id AS VARCHAR) AS row_key, 'street' AS column_name, length(rtrim(street, ' ')) AS len, 30 AS limit_chars FROM venue WHERE length(rtrim(street, ' ')) > 30
  UNION ALL
  SELECT 'venue' AS table_name, CAST(venue_id AS VARCHAR) AS row_key, 'city' AS column_name, length(rtrim(city, ' ')) AS len, 30 AS limit_chars FROM venue WHERE length(rtrim(city, ' ')) > 30
  UNION ALL
  SELECT 'coordinator' AS table_name, CAST(coordinator_id AS VARCHAR) AS row_key, 'first_name' AS column_name, length(rtrim(first_name, ' ')) AS len, 30 AS limit_chars FROM coordinator WHERE length(rtrim(first_name, ' ')) > 30
  UNION ALL
  SELECT 'coordinator' AS table_name, CAST(coordinator_id AS VARCHAR) AS row_key, 'last_name' AS column_name, length(rtrim(last_name, ' ')) AS len, 30 AS limit_chars FROM coordinator WHERE length(rtrim(last_name, ' ')) > 30
  UNION ALL
  SELECT 'participant' AS table_name, CAST(participant_id AS VARCHAR) AS row_key, 'first_name' AS column_name, length(rtrim(first_name, ' ')) AS len, 30 AS limit_chars FROM participant WHERE length(rtrim(first_name, ' ')) > 30
  UNION ALL
  SELECT 'participant' AS table_name, CAST(participant_id AS VARCHAR) AS row_key, 'last_name' AS column_name, length(rtrim(last_name, ' ')) AS len, 30 AS limit_chars FROM participant WHERE length(rtrim(last_name, ' ')) > 30
  UNION ALL
  SELECT 'participant' AS table_name, CAST(participant_id AS VARCHAR) AS row_key, 'email' AS column_name, length(rtrim(email, ' ')) AS len, 30 AS limit_chars FROM participant WHERE length(rtrim(email, ' ')) > 30
  UNION ALL
  SELECT 'participant' AS table_name, CAST(participant_id AS VARCHAR) AS row_key, 'title' AS column_name, length(rtrim(title, ' ')) AS len, 30 AS limit_chars FROM participant WHERE length(rtrim(title, ' ')) > 30
  UNION ALL
  SELECT 'participant' AS table_name, CAST(participant_id AS VARCHAR) AS row_key, 'institution' AS column_name, length(rtrim(institution, ' ')) AS len, 30 AS limit_chars FROM participant WHERE length(rtrim(institution, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'first_name' AS column_name, length(rtrim(first_name, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(first_name, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'last_name' AS column_name, length(rtrim(last_name, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(last_name, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'email' AS column_name, length(rtrim(email, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(email, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'title' AS column_name, length(rtrim(title, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(title, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'institution' AS column_name, length(rtrim(institution, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(institution, ' ')) > 30
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'committee_kind' AS column_name, length(rtrim(committee_kind, ' ')) AS len, 2 AS limit_chars FROM organizer WHERE length(rtrim(committee_kind, ' ')) > 2
  UNION ALL
  SELECT 'organizer' AS table_name, CAST(organizer_id AS VARCHAR) AS row_key, 'committee_name' AS column_name, length(rtrim(committee_name, ' ')) AS len, 30 AS limit_chars FROM organizer WHERE length(rtrim(committee_name, ' ')) > 30
  UNION ALL
  SELECT 'funder' AS table_name, funder AS row_key, 'funder' AS column_name, length(rtrim(funder, ' ')) AS len, 30 AS limit_chars FROM funder WHERE length(rtrim(funder, ' ')) > 30
  UNION ALL
  SELECT 'conference' AS table_name, CAST(conference_id AS VARCHAR) AS row_key, 'description' AS column_name, length(rtrim(description, ' ')) AS len, 100 AS limit_chars FROM conference WHERE length(rtrim(description, ' ')) > 100
  UNION ALL
  SELECT 'conference' AS table_name, CAST(conference_id AS VARCHAR) AS row_key, 'sponsor' AS column_name, length(rtrim(sponsor, ' ')) AS len, 30 AS limit_chars FROM conference WHERE length(rtrim(sponsor, ' ')) > 30
  UNION ALL
  SELECT 'conference' AS table_name, CAST(conference_id AS VARCHAR) AS row_key, 'funder' AS column_name, length(rtrim(funder, ' ')) AS len, 30 AS limit_chars FROM conference WHERE length(rtrim(funder, ' ')) > 30
  UNION ALL
  SELECT 'talk' AS table_name, CAST(talk_id AS VARCHAR) AS row_key, 'abstract' AS column_name, length(rtrim(abstract, ' ')) AS len, 100 AS limit_chars FROM talk WHERE length(rtrim(abstract, ' ')) > 100
  UNION ALL
  SELECT 'extra' AS table_name, CAST(extra_id AS VARCHAR) AS row_key, 'is_social' AS column_name, length(rtrim(is_social, ' ')) AS len, 2 AS limit_chars FROM extra WHERE length(rtrim(is_social, ' ')) > 2
  UNION ALL
  SELECT 'extra' AS table_name, CAST(extra_id AS VARCHAR) AS row_key, 'is_break' AS column_name, length(rtrim(is_break, ' ')) AS len, 2 AS limit_chars FROM extra WHERE length(rtrim(is_break, ' ')) > 2
  UNION ALL
  SELECT 'extra' AS table_name, CAST(extra_id AS VARCHAR) AS row_key, 'description' AS column_name, length(rtrim(description, ' ')) AS len, 30 AS limit_chars FROM extra WHERE length(rtrim(description, ' ')) > 30
  UNION ALL
  SELECT 'admission' AS table_name, CAST(session_id AS VARCHAR) || '|' || CAST(participant_id AS VARCHAR) AS row_key, 'is_special' AS column_name, length(rtrim(is_special, ' ')) AS len, 2 AS limit_chars FROM admission WHERE length(rtrim(is_special, ' ')) > 2
  UNION ALL
  SELECT 'admission' AS table_name, CAST(session_id AS VARCHAR) || '|' || CAST(participant_id AS VARCHAR) AS row_key, 'is_keynote' AS column_name, length(rtrim(is_keynote, ' ')) AS len, 2 AS limit_chars FROM admission WHERE length(rtrim(is_keynote, ' ')) > 2
)
SELECT table_name, row_key, column_name, CAST(max(len) AS INTEGER) AS length, CAST(limit_chars AS INTEGER) AS limit_chars, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY table_name, row_key, column_name, limit_chars
