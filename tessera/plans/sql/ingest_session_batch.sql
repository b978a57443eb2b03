WITH t AS (
  SELECT s.*, regexp_extract(trim(start_time), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS p,
         regexp_full_match(trim(start_time), '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?') AS shaped
  FROM conf_session s
),
typed AS (
  SELECT session_id, conference_id, coordinator_id, start_time,
         CASE WHEN shaped AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59
                   AND (p.s = '' OR TRY_CAST(p.s AS INT) <= 59)
              THEN printf('%02d:%02d:%02d', TRY_CAST(p.h AS INT), TRY_CAST(p.m AS INT), CASE WHEN p.s = '' THEN 0 ELSE TRY_CAST(p.s AS INT) END)
         END AS typed_time
  FROM t
),
judged AS (
  SELECT session_id, typed_time,
         CASE WHEN start_time IS NULL THEN 'not_null'
              WHEN typed_time IS NULL THEN 'bad_time'
              WHEN conference_id NOT IN (SELECT conference_id FROM conference)
                OR coordinator_id NOT IN (SELECT coordinator_id FROM coordinator) THEN 'foreign_key'
         END AS rule
  FROM typed
)
SELECT session_id, typed_time AS start_time, rule IS NULL AS accepted, rule FROM judged
