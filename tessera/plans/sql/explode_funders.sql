WITH pieces AS (
  SELECT DISTINCT conference_id, trim(piece) AS funder
  FROM (SELECT conference_id, unnest(regexp_split_to_array(funder, '[,;/]')) AS piece FROM conference WHERE funder IS NOT NULL)
  WHERE trim(piece) <> ''
)
SELECT p.conference_id, p.funder, EXISTS (SELECT 1 FROM funder f WHERE f.funder = p.funder) AS known
FROM pieces p
