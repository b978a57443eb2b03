WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                 THEN strftime(CAST('2000-01-01 ' || lpad(split_part(trim(start_time), ':', 1), 2, '0') || ':' || split_part(trim(start_time), ':', 2)
                      || ':' || coalesce(nullif(split_part(trim(start_time), ':', 3), ''), '00') AS TIMESTAMP), '%H:%M:%S') END AS at
  FROM conf_session
),
talks AS (SELECT session_id, list(abstract ORDER BY talk_id) AS talks FROM talk GROUP BY session_id),
extras AS (SELECT session_id, list(description ORDER BY extra_id) AS extras FROM extra GROUP BY session_id)
SELECT s.conference_id,
       CAST(row_number() OVER (PARTITION BY s.conference_id ORDER BY s.session_date, s.at NULLS LAST, s.session_id) AS INTEGER) AS position,
       s.session_id, s.session_date, s.at AS start_time, v.street, v.street_no, v.city,
       k.first_name AS chair_first_name, k.last_name AS chair_last_name,
       coalesce(t.talks, []) AS talks, coalesce(e.extras, []) AS extras
FROM timed s
JOIN conference c ON c.conference_id = s.conference_id
LEFT JOIN venue v ON v.venue_id = c.venue_id
LEFT JOIN coordinator k ON k.coordinator_id = s.coordinator_id
LEFT JOIN talks t ON t.session_id = s.session_id
LEFT JOIN extras e ON e.session_id = s.session_id
