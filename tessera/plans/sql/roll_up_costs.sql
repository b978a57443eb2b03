WITH t AS (
  SELECT s.conference_id, sum(coalesce(k.cost, 0)) AS talk_cost
  FROM talk k JOIN conf_session s ON s.session_id = k.session_id GROUP BY s.conference_id
)
SELECT c.conference_id, c.cost, CAST(c.cost + coalesce(t.talk_cost, 0) AS BIGINT) AS new_cost
FROM conference c LEFT JOIN t ON t.conference_id = c.conference_id
