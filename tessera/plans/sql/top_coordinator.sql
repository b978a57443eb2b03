WITH counts AS (
  SELECT s.conference_id, s.coordinator_id, count(*) AS sessions
  FROM conf_session s
  WHERE s.coordinator_id IN (SELECT coordinator_id FROM coordinator)
  GROUP BY s.conference_id, s.coordinator_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conference_id ORDER BY sessions DESC, coordinator_id ASC) AS rn
  FROM counts
)
SELECT c.conference_id, r.coordinator_id, k.first_name, k.last_name, k.birth_date, CAST(r.sessions AS BIGINT) AS sessions
FROM conference c
LEFT JOIN ranked r ON r.conference_id = c.conference_id AND r.rn = 1
LEFT JOIN coordinator k ON k.coordinator_id = r.coordinator_id
