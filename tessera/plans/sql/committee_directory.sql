WITH pairs AS (
  SELECT committee_id, committee_kind, committee_name, count(*) AS n
  FROM organizer WHERE committee_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY committee_id
           ORDER BY n DESC, committee_kind ASC NULLS LAST, committee_name ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY committee_id) AS variants
  FROM pairs
)
SELECT committee_id, committee_kind AS kind, committee_name AS name, CAST(variants AS BIGINT) AS variants
FROM ranked WHERE rn = 1
