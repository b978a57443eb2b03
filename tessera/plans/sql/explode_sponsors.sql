SELECT DISTINCT conference_id, trim(piece) AS sponsor
FROM (SELECT conference_id, unnest(regexp_split_to_array(sponsor, '[,;/]')) AS piece FROM conference WHERE sponsor IS NOT NULL)
WHERE trim(piece) <> ''
