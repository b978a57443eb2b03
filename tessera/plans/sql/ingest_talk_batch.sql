WITH ok_session AS (
  SELECT s.session_id, s.conference_id FROM conf_session s
  WHERE s.conference_id IN (SELECT conference_id FROM conference)
),
accepted AS (
  SELECT k.* FROM talk k
  WHERE k.abstract IS NOT NULL AND length(rtrim(k.abstract, ' ')) <= 100
    AND k.session_id IN (SELECT session_id FROM ok_session)
),
per_conf AS (
  SELECT s.conference_id, sum(coalesce(a.cost, 0)) AS talk_cost, count(*) AS n
  FROM accepted a JOIN ok_session s ON s.session_id = a.session_id GROUP BY s.conference_id
)
SELECT c.conference_id, c.cost,
       CAST(coalesce(p.talk_cost, 0) AS BIGINT) AS talk_cost,
       CAST(c.cost + coalesce(p.talk_cost, 0) AS BIGINT) AS new_cost,
       CAST(coalesce(p.n, 0) AS BIGINT) AS accepted_talks
FROM conference c LEFT JOIN per_conf p ON p.conference_id = c.conference_id
