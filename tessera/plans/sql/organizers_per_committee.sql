SELECT committee_id, CAST(count(*) AS BIGINT) AS organizers
FROM organizer WHERE committee_id IS NOT NULL
GROUP BY committee_id
