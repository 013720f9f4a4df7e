SELECT
  event_type,
  count(*)::BIGINT AS events,
  (count(DISTINCT uid) + (count(*) FILTER (WHERE uid IS NULL) > 0)::INT)::BIGINT AS users,
  (count(DISTINCT item_id) + (count(*) FILTER (WHERE item_id IS NULL) > 0)::INT)::BIGINT AS items,
  avg(is_organic)::DOUBLE AS organic_share,
  avg(played_ratio_pct)::DOUBLE AS avg_played_ratio_pct
FROM multi_event
GROUP BY event_type
