SELECT
  ("timestamp" // 86400)::BIGINT AS time_period,
  count(*)::BIGINT AS events,
  (count(DISTINCT uid) + (count(*) FILTER (WHERE uid IS NULL) > 0)::INT)::BIGINT AS dau,
  avg(is_organic)::DOUBLE AS organic_share,
  (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
  (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS likes,
  coalesce(sum(CASE WHEN event_type = 'listen' THEN track_length_seconds * (CASE WHEN played_ratio_pct < 0 THEN 0 WHEN played_ratio_pct > 100 THEN 100 ELSE played_ratio_pct END) END), 0)::BIGINT / 100.0::DOUBLE AS played_seconds
FROM multi_event
GROUP BY 1
