WITH rows AS (
  SELECT a.participant_id, a.session_id, s.conference_id, a.admitted_at,
         CASE WHEN replace(lower(trim(nfc_normalize(a.is_keynote))), 'ì', 'i') IN ('si', 's') THEN a.session_id END AS k
  FROM admission a LEFT JOIN conf_session s ON a.session_id = s.session_id
), agg AS (
  SELECT participant_id, count(DISTINCT session_id) AS sessions, count(DISTINCT conference_id) AS conferences,
         count(DISTINCT k) AS keynote_sessions, min(admitted_at) AS first_admitted_at, max(admitted_at) AS last_admitted_at
  FROM rows GROUP BY participant_id
)
SELECT p.participant_id,
       CAST(coalesce(g.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(g.conferences, 0) AS BIGINT) AS conferences,
       CAST(coalesce(g.keynote_sessions, 0) AS BIGINT) AS keynote_sessions,
       g.first_admitted_at, g.last_admitted_at
FROM participant p LEFT JOIN agg g ON g.participant_id = p.participant_id
