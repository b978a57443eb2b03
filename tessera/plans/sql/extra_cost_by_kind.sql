WITH e AS (
  SELECT s.conference_id, coalesce(x.extra_cost, 0) AS c,
         coalesce(replace(lower(trim(nfc_normalize(x.is_social))), 'ì', 'i') IN ('si', 's'), false) AS soc,
         coalesce(replace(lower(trim(nfc_normalize(x.is_break))), 'ì', 'i') IN ('si', 's'), false) AS brk
  FROM extra x JOIN conf_session s ON x.session_id = s.session_id
)
SELECT conference_id,
       CAST(sum(CASE WHEN soc THEN c ELSE 0 END) AS BIGINT) AS social_cost,
       CAST(sum(CASE WHEN brk THEN c ELSE 0 END) AS BIGINT) AS break_cost,
       CAST(sum(CASE WHEN NOT soc AND NOT brk THEN c ELSE 0 END) AS BIGINT) AS untyped_cost,
       CAST(count(*) AS BIGINT) AS extras
FROM e GROUP BY conference_id
