WITH years AS (
  SELECT funder, budget_year, sum(amount) AS year_budget FROM funder_budget GROUP BY funder, budget_year
)
SELECT y.funder, y.budget_year, CAST(m.month AS INTEGER) AS month, CAST(y.year_budget AS BIGINT) AS year_budget,
       CAST((SELECT coalesce(sum(cost), 0) FROM conference c
             WHERE c.funder = y.funder AND cost >= 0 AND year(start_date) = y.budget_year AND month(start_date) = m.month) AS BIGINT) AS committed,
       CAST(y.year_budget - (SELECT coalesce(sum(cost), 0) FROM conference c
             WHERE c.funder = y.funder AND cost >= 0 AND year(start_date) = y.budget_year AND month(start_date) <= m.month) AS BIGINT) AS headroom,
       CAST((SELECT max(budget) FROM funder f WHERE f.funder = y.funder)
             - (SELECT coalesce(sum(cost), 0) FROM conference c WHERE c.funder = y.funder AND cost >= 0) AS BIGINT) AS approvable
FROM years y CROSS JOIN range(1, 13) m(month)
