SELECT t.talk_id,
       CAST(coalesce(len(t.feedback), 0) AS BIGINT) AS feedback,
       CAST(coalesce(len(list_filter(t.feedback, lambda e: e.comment IS NOT NULL AND trim(e.comment) <> '')), 0) AS BIGINT) AS comments
FROM talk t
