SELECT c.conference_id, CAST(coalesce(f.n, 0) AS BIGINT) AS flagged
FROM conference c
LEFT JOIN (
  SELECT s.conference_id, count(*) AS n
  FROM admission a JOIN conf_session s ON a.session_id = s.session_id
  WHERE replace(lower(trim(nfc_normalize(a.is_special))), 'ì', 'i') IN ('si', 's')
  GROUP BY s.conference_id
) f ON f.conference_id = c.conference_id
