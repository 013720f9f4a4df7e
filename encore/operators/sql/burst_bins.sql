SELECT uid, "timestamp", count(*)::BIGINT AS events,
  (count(DISTINCT item_id) + (count(*) FILTER (WHERE item_id IS NULL) > 0)::INT)::BIGINT AS items,
  (count(DISTINCT event_type) + (count(*) FILTER (WHERE event_type IS NULL) > 0)::INT)::BIGINT AS event_types
FROM multi_event GROUP BY uid, "timestamp"
