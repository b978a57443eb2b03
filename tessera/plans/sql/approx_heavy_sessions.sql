SELECT session_id, CAST(count(*) AS BIGINT) AS rows_estimate
FROM admission
GROUP BY session_id
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM admission)
