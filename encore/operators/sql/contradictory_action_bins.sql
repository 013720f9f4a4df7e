SELECT uid, item_id, "timestamp",
  bool_or(event_type = 'like') AS has_like, bool_or(event_type = 'unlike') AS has_unlike,
  bool_or(event_type = 'dislike') AS has_dislike, bool_or(event_type = 'undislike') AS has_undislike
FROM multi_event
WHERE event_type IS NOT NULL AND event_type <> 'listen'
GROUP BY uid, item_id, "timestamp"
HAVING (bool_or(event_type = 'like') AND bool_or(event_type = 'unlike')) OR (bool_or(event_type = 'dislike') AND bool_or(event_type = 'undislike'))
