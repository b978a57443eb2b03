WITH people AS (
  SELECT DISTINCT s.conference_id, a.participant_id
  FROM admission a JOIN conf_session s ON a.session_id = s.session_id
), ages AS (
  SELECT participant_id,
         year(DATE '2027-01-01') - year(birth_date)
           - CASE WHEN (month(DATE '2027-01-01'), day(DATE '2027-01-01')) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM participant
  WHERE email IS NOT NULL AND birth_date IS NOT NULL
)
SELECT p.conference_id, CAST(avg(g.age) AS DOUBLE) AS mean_age, CAST(count(*) AS BIGINT) AS participants
FROM people p JOIN ages g ON g.participant_id = p.participant_id
GROUP BY p.conference_id
