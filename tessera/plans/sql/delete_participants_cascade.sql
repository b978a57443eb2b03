SELECT p.participant_id, CAST((SELECT count(*) FROM admission a WHERE a.participant_id = p.participant_id) AS BIGINT) AS removed_admissions
FROM participant p WHERE p.participant_id % 10 = 1
