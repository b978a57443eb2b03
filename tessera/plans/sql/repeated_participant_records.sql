WITH k AS (
  SELECT participant_id,
         lower(trim(nfc_normalize(first_name))) AS f, lower(trim(nfc_normalize(last_name))) AS l,
         lower(trim(nfc_normalize(email))) AS e, lower(trim(nfc_normalize(title))) AS t,
         lower(trim(nfc_normalize(institution))) AS i, street_no, birth_date
  FROM participant
), g AS (
  SELECT participant_id,
         min(participant_id) OVER (PARTITION BY f, l, e, t, i, street_no, birth_date) AS first_id,
         count(*) OVER (PARTITION BY f, l, e, t, i, street_no, birth_date) AS group_size
  FROM k
)
SELECT participant_id, first_id, CAST(group_size AS BIGINT) AS group_size FROM g WHERE group_size >= 2
