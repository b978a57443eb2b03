SELECT 'conference' AS table_name, CAST(conference_id AS VARCHAR) AS row_key, 'cost_not_negative' AS rule, CAST(cost AS BIGINT) AS value
FROM conference WHERE cost < 0
UNION ALL
SELECT 'venue', CAST(venue_id AS VARCHAR), 'street_no_positive', CAST(street_no AS BIGINT) FROM venue WHERE street_no <= 0
UNION ALL
SELECT 'venue', CAST(venue_id AS VARCHAR), 'street_no_valid', CAST(street_no AS BIGINT) FROM venue WHERE street_no < 1 OR street_no > 999
