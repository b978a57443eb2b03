WITH sizes AS (SELECT session_id, count(DISTINCT participant_id) AS participants FROM admission GROUP BY session_id)
SELECT s.session_id, s.conference_id, c.venue_id, v.capacity, a.participants, a.participants - v.capacity AS excess
FROM conf_session s
JOIN conference c ON c.conference_id = s.conference_id
JOIN venue_capacity v ON v.venue_id = c.venue_id
JOIN sizes a ON a.session_id = s.session_id
WHERE a.participants > v.capacity
