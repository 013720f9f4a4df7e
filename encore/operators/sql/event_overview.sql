SELECT
  count(*)::BIGINT AS rows,
  (count(DISTINCT uid) + (count(*) FILTER (WHERE uid IS NULL) > 0)::INT)::BIGINT AS users,
  (count(DISTINCT item_id) + (count(*) FILTER (WHERE item_id IS NULL) > 0)::INT)::BIGINT AS items,
  (count(DISTINCT event_type) + (count(*) FILTER (WHERE event_type IS NULL) > 0)::INT)::BIGINT AS event_types,
  min("timestamp")::BIGINT AS timestamp_min,
  max("timestamp")::BIGINT AS timestamp_max
FROM multi_event
