WITH u AS (
  SELECT 'is_special' AS column_name, is_special AS raw_value FROM admission
  UNION ALL
  SELECT 'is_keynote', is_keynote FROM admission
)
SELECT column_name, raw_value,
       replace(lower(trim(nfc_normalize(raw_value))), 'ì', 'i') IN ('si', 's') AS normalized,
       CAST(count(*) AS BIGINT) AS rows
FROM u GROUP BY column_name, raw_value
