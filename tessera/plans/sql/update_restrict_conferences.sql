WITH m AS (SELECT conference_id AS old, conference_id + 1000000000000 AS new FROM conference WHERE conference_id % 10 = 9),
b AS (
  SELECT old, 'conf_session' AS t FROM m WHERE old IN (SELECT conference_id FROM conf_session)
  UNION SELECT old, 'management' FROM m WHERE old IN (SELECT conference_id FROM management)
  UNION SELECT old, 'conference' FROM m WHERE new IN (SELECT conference_id FROM conference)
), g AS (SELECT old, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY old),
n AS (SELECT conference_id, count(*) AS c FROM hosting GROUP BY conference_id)
SELECT m.old AS conference_id, m.new AS new_id, g.old IS NULL AS updated,
       coalesce(g.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by,
       CAST(CASE WHEN g.old IS NULL THEN coalesce(n.c, 0) ELSE 0 END AS BIGINT) AS rewritten_hosting
FROM m LEFT JOIN g ON g.old = m.old LEFT JOIN n ON n.conference_id = m.old
