WITH pairs AS (
  SELECT DISTINCT conference_id, venue_id FROM hosting
  WHERE conference_id IN (SELECT conference_id FROM conference)
    AND venue_id IN (SELECT venue_id FROM venue)
)
SELECT p.conference_id, p.venue_id,
       EXISTS (SELECT 1 FROM conference c WHERE c.conference_id = p.conference_id AND c.venue_id = p.venue_id) AS main
FROM pairs p
