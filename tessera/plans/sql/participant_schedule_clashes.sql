WITH t AS (
  SELECT session_id, session_date,
         regexp_extract(trim(start_time), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS p,
         regexp_full_match(trim(start_time), '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?') AS shaped
  FROM conf_session
),
placed AS (
  SELECT session_id, session_date,
         printf('%02d:%02d:%02d', TRY_CAST(p.h AS INT), TRY_CAST(p.m AS INT), CASE WHEN p.s = '' THEN 0 ELSE TRY_CAST(p.s AS INT) END) AS start_time
  FROM t
  WHERE shaped AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59 AND (p.s = '' OR TRY_CAST(p.s AS INT) <= 59)
),
pairs AS (SELECT DISTINCT session_id, participant_id FROM admission)
SELECT a.participant_id, s.session_date, s.start_time,
       CAST(count(*) AS BIGINT) AS sessions, min(a.session_id) AS first_session_id
FROM pairs a JOIN placed s ON s.session_id = a.session_id
GROUP BY a.participant_id, s.session_date, s.start_time
HAVING count(*) >= 2
