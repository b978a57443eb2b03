WITH g AS (
  SELECT venue_id,
         min(venue_id) OVER (PARTITION BY street, street_no, city) AS first_venue_id,
         count(*) OVER (PARTITION BY street, street_no, city) AS group_size
  FROM venue WHERE street IS NOT NULL AND street_no IS NOT NULL AND city IS NOT NULL
)
SELECT venue_id, first_venue_id, CAST(group_size AS BIGINT) AS group_size FROM g WHERE group_size >= 2
