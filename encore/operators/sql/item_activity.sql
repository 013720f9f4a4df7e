SELECT
  item_id,
  count(*)::BIGINT AS events,
  (count(DISTINCT uid) + (count(*) FILTER (WHERE uid IS NULL) > 0)::INT)::BIGINT AS users,
  (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
  (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS likes,
  (count(*) FILTER (WHERE event_type = 'dislike'))::BIGINT AS dislikes,
  avg(played_ratio_pct)::DOUBLE AS avg_played_ratio_pct,
  max(track_length_seconds)::BIGINT AS track_length_seconds
FROM multi_event
GROUP BY item_id
