SELECT extra_id,
       CASE WHEN is_social IS NOT NULL THEN replace(lower(trim(nfc_normalize(is_social))), 'ì', 'i') IN ('si', 's') END AS is_social,
       CASE WHEN is_break IS NOT NULL THEN replace(lower(trim(nfc_normalize(is_break))), 'ì', 'i') IN ('si', 's') END AS is_break,
       session_id, extra_cost
FROM extra
WHERE description IS NOT NULL AND length(rtrim(description, ' ')) <= 30
  AND session_id IN (SELECT session_id FROM conf_session)
