WITH folded AS (
  SELECT participant_id, street_no, birth_date,
         lower(trim(nfc_normalize(first_name))) AS a, lower(trim(nfc_normalize(last_name))) AS b, lower(trim(nfc_normalize(email))) AS c,
         lower(trim(nfc_normalize(title))) AS d, lower(trim(nfc_normalize(institution))) AS e
  FROM participant
),
people AS (
  SELECT list(participant_id ORDER BY participant_id) AS ids FROM folded GROUP BY a, b, c, d, e, street_no, birth_date HAVING count(*) > 1
),
member AS (SELECT ids[1] AS kept, unnest(ids) AS participant_id FROM people),
entries AS (SELECT unnest(feedback).participant_id AS participant_id FROM talk)
SELECT ids[1] AS participant_id, ids[2:] AS merged_ids,
       (SELECT count(DISTINCT session_id) FROM admission JOIN member USING (participant_id) WHERE kept = ids[1]) AS sessions,
       (SELECT count(*) FROM entries JOIN member USING (participant_id) WHERE kept = ids[1]) AS feedback
FROM people
