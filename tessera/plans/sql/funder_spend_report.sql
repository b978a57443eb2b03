WITH agg AS (
  SELECT funder, count(*) AS conferences, sum(CASE WHEN cost >= 0 THEN cost ELSE 0 END) AS committed
  FROM conference GROUP BY funder
)
SELECT f.funder, f.budget,
       CAST(coalesce(a.conferences, 0) AS BIGINT) AS conferences,
       CAST(coalesce(a.committed, 0) AS BIGINT) AS committed,
       CAST(f.budget - coalesce(a.committed, 0) AS BIGINT) AS remaining,
       (f.budget - coalesce(a.committed, 0)) < 0 AS over_budget
FROM funder f LEFT JOIN agg a ON a.funder = f.funder
