WITH items AS (
    SELECT session_id, cost FROM talk
    UNION ALL
    SELECT session_id, extra_cost FROM extra
), added AS (
    SELECT s.conference_id, sum(coalesce(i.cost, 0)) AS cost FROM items i JOIN conf_session s USING (session_id) GROUP BY s.conference_id
), pieces AS (
    SELECT conference_id, generate_subscripts(p, 1) AS i, trim(unnest(p), ' ') AS funder
    FROM (SELECT conference_id, regexp_split_to_array(funder, '[,;/]') AS p FROM conference WHERE funder IS NOT NULL)
), named AS (
    SELECT conference_id, funder, row_number() OVER (PARTITION BY conference_id ORDER BY min(i)) - 1 AS place,
           count(*) OVER (PARTITION BY conference_id) AS n
    FROM pieces WHERE funder <> '' GROUP BY conference_id, funder
), bills AS (
    SELECT c.conference_id, c.cost + coalesce(a.cost, 0) AS bill
    FROM conference c LEFT JOIN added a USING (conference_id)
    WHERE c.cost >= 0 AND c.cost + coalesce(a.cost, 0) >= 0
)
SELECT b.conference_id, n.funder, CAST(b.bill // n.n + CASE WHEN n.place < b.bill % n.n THEN 1 ELSE 0 END AS BIGINT) AS share,
       n.funder IN (SELECT funder FROM funder) AS known
FROM bills b JOIN named n USING (conference_id)
