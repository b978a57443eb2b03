WITH t AS (
  SELECT session_id, coordinator_id, session_date,
         regexp_extract(trim(start_time), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS p,
         regexp_full_match(trim(start_time), '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?') AS shaped
  FROM conf_session
),
placed AS (
  SELECT session_id, coordinator_id, session_date,
         printf('%02d:%02d:%02d', TRY_CAST(p.h AS INT), TRY_CAST(p.m AS INT), CASE WHEN p.s = '' THEN 0 ELSE TRY_CAST(p.s AS INT) END) AS start_time
  FROM t
  WHERE shaped AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59 AND (p.s = '' OR TRY_CAST(p.s AS INT) <= 59)
)
SELECT coordinator_id, session_date, start_time,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, min(session_id) AS first_session_id
FROM placed
GROUP BY coordinator_id, session_date, start_time
HAVING count(DISTINCT session_id) >= 2
