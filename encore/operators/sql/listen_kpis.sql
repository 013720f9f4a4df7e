SELECT
  count(*)::BIGINT AS listens,
  (count(*) FILTER (WHERE played_ratio_pct < 10))::BIGINT AS short_listens_lt_10pct,
  (count(*) FILTER (WHERE played_ratio_pct >= 90))::BIGINT AS completed_listens_ge_90pct,
  (count(*) FILTER (WHERE played_ratio_pct > 100))::BIGINT AS ratio_over_100pct,
  coalesce(sum(track_length_seconds * played_ratio_pct), 0)::BIGINT / 360000.0::DOUBLE AS raw_played_hours,
  coalesce(sum(track_length_seconds * (CASE WHEN played_ratio_pct < 0 THEN 0 WHEN played_ratio_pct > 100 THEN 100 ELSE played_ratio_pct END)), 0)::BIGINT / 360000.0::DOUBLE AS capped_played_hours
FROM multi_event
WHERE event_type = 'listen'
