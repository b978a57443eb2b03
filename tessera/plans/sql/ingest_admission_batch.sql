WITH v AS (
  SELECT a.* FROM admission a
  WHERE a.is_special IS NOT NULL AND a.is_keynote IS NOT NULL
    AND a.session_id IN (SELECT session_id FROM conf_session)
    AND a.participant_id IN (SELECT participant_id FROM participant)
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY session_id, participant_id ORDER BY admitted_at NULLS LAST, is_special, is_keynote) AS rn
  FROM v
)
SELECT session_id, participant_id,
       replace(lower(trim(nfc_normalize(is_special))), 'ì', 'i') IN ('si', 's') AS is_special,
       replace(lower(trim(nfc_normalize(is_keynote))), 'ì', 'i') IN ('si', 's') AS is_keynote,
       admitted_at
FROM r WHERE rn = 1
