SELECT c.conference_id,
       CAST(coalesce(c.cost, 0) + coalesce(x.extra_cost, 0) AS BIGINT) AS total_cost
FROM conference c
LEFT JOIN (
  SELECT s.conference_id, sum(coalesce(e.extra_cost, 0)) AS extra_cost
  FROM extra e JOIN conf_session s ON e.session_id = s.session_id
  GROUP BY s.conference_id
) x ON x.conference_id = c.conference_id
