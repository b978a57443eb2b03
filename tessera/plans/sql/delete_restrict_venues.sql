WITH b AS (
  SELECT venue_id, 'conference' AS t FROM conference
  UNION SELECT venue_id, 'hosting' FROM hosting
), g AS (SELECT venue_id, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY venue_id)
SELECT v.venue_id, g.venue_id IS NULL AS deleted, coalesce(g.blocked_by, CAST([] AS VARCHAR[])) AS blocked_by
FROM venue v LEFT JOIN g ON g.venue_id = v.venue_id
