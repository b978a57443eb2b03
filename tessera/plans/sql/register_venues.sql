SELECT venue_id,
       street IS NULL OR street_no IS NULL OR city IS NULL
       OR venue_id = min(venue_id) OVER (PARTITION BY street, street_no, city) AS accepted
FROM venue
