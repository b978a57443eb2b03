WITH requests AS (
    SELECT session_id, participant_id, min(admitted_at) AS since FROM admission GROUP BY session_id, participant_id
), ranked AS (
    SELECT r.session_id, r.participant_id, v.capacity,
           row_number() OVER (PARTITION BY r.session_id ORDER BY r.since NULLS LAST, r.participant_id) AS place
    FROM requests r
    JOIN conf_session s USING (session_id)
    JOIN conference c USING (conference_id)
    LEFT JOIN venue_capacity v USING (venue_id)
)
SELECT session_id, participant_id, capacity IS NULL OR place <= capacity AS seated,
       CASE WHEN place > capacity THEN place - capacity END AS waiting_position
FROM ranked
