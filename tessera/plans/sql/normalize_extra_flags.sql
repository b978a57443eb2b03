WITH f AS (
  SELECT extra_id,
         replace(lower(trim(nfc_normalize(is_social))), 'ì', 'i') IN ('si', 's') AS is_social,
         replace(lower(trim(nfc_normalize(is_break))), 'ì', 'i') IN ('si', 's') AS is_break
  FROM extra
)
SELECT extra_id, is_social, is_break,
       CASE WHEN coalesce(is_social, false) AND coalesce(is_break, false) THEN 'both'
            WHEN coalesce(is_social, false) THEN 'social'
            WHEN coalesce(is_break, false) THEN 'break'
            ELSE 'neither' END AS kind
FROM f
