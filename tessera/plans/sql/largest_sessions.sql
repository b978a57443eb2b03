WITH sizes AS (
  SELECT s.session_id, s.conference_id, coalesce(p.n, 0) AS participants
  FROM conf_session s
  LEFT JOIN (SELECT session_id, count(DISTINCT participant_id) AS n FROM admission GROUP BY session_id) p
    ON p.session_id = s.session_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY participants DESC, session_id ASC) AS rank FROM sizes
)
SELECT CAST(rank AS INTEGER) AS rank, session_id, conference_id, CAST(participants AS BIGINT) AS participants
FROM ranked WHERE rank <= 20
