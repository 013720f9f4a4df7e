SELECT
  (count(*) FILTER (WHERE uid IS NULL))::BIGINT AS uid,
  (count(*) FILTER (WHERE "timestamp" IS NULL))::BIGINT AS "timestamp",
  (count(*) FILTER (WHERE item_id IS NULL))::BIGINT AS item_id,
  (count(*) FILTER (WHERE is_organic IS NULL))::BIGINT AS is_organic,
  (count(*) FILTER (WHERE played_ratio_pct IS NULL))::BIGINT AS played_ratio_pct,
  (count(*) FILTER (WHERE track_length_seconds IS NULL))::BIGINT AS track_length_seconds,
  (count(*) FILTER (WHERE event_type IS NULL))::BIGINT AS event_type
FROM multi_event
