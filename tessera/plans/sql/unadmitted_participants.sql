SELECT participant_id FROM participant p
WHERE NOT EXISTS (SELECT 1 FROM admission a WHERE a.participant_id = p.participant_id)
