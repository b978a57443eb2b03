SELECT c.conference_id, CAST(coalesce(m.n, 0) AS BIGINT) AS organizers
FROM conference c
LEFT JOIN (SELECT conference_id, count(DISTINCT organizer_id) AS n FROM management GROUP BY conference_id) m
  ON m.conference_id = c.conference_id
