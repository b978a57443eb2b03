SELECT talk_id, CAST(pos AS INTEGER) AS position, e.participant_id, e.comment, e.posted_at
FROM (
  SELECT talk_id, unnest(feedback) AS e, unnest(range(1, len(feedback) + 1)) AS pos
  FROM talk WHERE feedback IS NOT NULL AND len(feedback) > 0
)
