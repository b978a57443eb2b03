SELECT o.organizer_id, CAST((SELECT count(*) FROM management m WHERE m.organizer_id = o.organizer_id) AS BIGINT) AS removed_management
FROM organizer o WHERE o.organizer_id % 10 = 7
