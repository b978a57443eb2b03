WITH s AS (SELECT conference_id, count(*) AS sessions FROM conf_session GROUP BY conference_id),
t AS (SELECT cs.conference_id, count(*) AS talks FROM talk JOIN conf_session cs USING (session_id) GROUP BY cs.conference_id),
a AS (
  SELECT cs.conference_id, count(DISTINCT ad.participant_id) AS participants,
         count(*) FILTER (WHERE replace(lower(trim(nfc_normalize(ad.is_special))), 'ì', 'i') IN ('si', 's')) AS flagged
  FROM admission ad JOIN conf_session cs USING (session_id) GROUP BY cs.conference_id
),
x AS (SELECT cs.conference_id, sum(coalesce(e.extra_cost, 0)) AS extra_cost FROM extra e JOIN conf_session cs USING (session_id) GROUP BY cs.conference_id)
SELECT c.conference_id,
       CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(t.talks, 0) AS BIGINT) AS talks,
       CAST(coalesce(a.participants, 0) AS BIGINT) AS participants,
       CAST(coalesce(a.flagged, 0) AS BIGINT) AS flagged,
       CAST(coalesce(c.cost, 0) + coalesce(x.extra_cost, 0) AS BIGINT) AS total_cost
FROM conference c
LEFT JOIN s USING (conference_id) LEFT JOIN t USING (conference_id)
LEFT JOIN a USING (conference_id) LEFT JOIN x USING (conference_id)
