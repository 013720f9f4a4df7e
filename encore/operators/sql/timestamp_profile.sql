SELECT
  (count(*) FILTER (WHERE "timestamp" % 5 <> 0))::BIGINT AS timestamps_not_aligned_to_5s,
  (max("timestamp") // 86400)::BIGINT AS max_day_index
FROM multi_event
