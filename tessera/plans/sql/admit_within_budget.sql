WITH RECURSIVE cand AS (
  SELECT c.conference_id, c.funder, c.cost, f.budget,
         row_number() OVER (PARTITION BY c.funder ORDER BY c.conference_id) AS rn
  FROM conference c LEFT JOIN funder f ON f.funder = c.funder
  WHERE c.cost IS NOT NULL AND c.cost >= 0 AND c.funder IS NOT NULL
), walk AS (
  SELECT funder, rn, conference_id, budget IS NULL OR cost <= budget AS accepted, CAST(0 AS BIGINT) AS spent_before,
         CAST(CASE WHEN budget IS NULL OR cost <= budget THEN cost ELSE 0 END AS BIGINT) AS spent_after
  FROM cand WHERE rn = 1
  UNION ALL
  SELECT c.funder, c.rn, c.conference_id,
         c.budget IS NULL OR c.cost <= c.budget - w.spent_after,
         w.spent_after,
         CAST(w.spent_after + CASE WHEN c.budget IS NULL OR c.cost <= c.budget - w.spent_after THEN c.cost ELSE 0 END AS BIGINT)
  FROM walk w JOIN cand c ON c.funder = w.funder AND c.rn = w.rn + 1
)
SELECT conference_id, accepted, spent_before FROM walk
UNION ALL
SELECT conference_id, true, CAST(0 AS BIGINT) FROM conference WHERE cost IS NOT NULL AND cost >= 0 AND funder IS NULL
