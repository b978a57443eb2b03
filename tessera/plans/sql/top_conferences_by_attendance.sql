WITH counts AS (
  SELECT c.conference_id, coalesce(p.n, 0) AS participants
  FROM conference c
  LEFT JOIN (
    SELECT s.conference_id, count(DISTINCT a.participant_id) AS n
    FROM admission a JOIN conf_session s ON a.session_id = s.session_id
    GROUP BY s.conference_id
  ) p ON p.conference_id = c.conference_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY participants DESC, conference_id ASC) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, conference_id, CAST(participants AS BIGINT) AS participants
FROM ranked WHERE rank <= 10
