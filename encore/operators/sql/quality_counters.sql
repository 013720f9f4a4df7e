SELECT
  count(*)::BIGINT AS rows,
  (count(*) FILTER (WHERE uid IS NULL OR item_id IS NULL OR "timestamp" IS NULL OR is_organic IS NULL OR event_type IS NULL))::BIGINT AS missing_core_fields,
  (count(*) FILTER (WHERE is_organic NOT IN (0, 1)))::BIGINT AS invalid_is_organic,
  (count(*) FILTER (WHERE event_type NOT IN ('listen', 'like', 'unlike', 'dislike', 'undislike')))::BIGINT AS invalid_event_type,
  (count(*) FILTER (WHERE (event_type = 'listen' AND (played_ratio_pct IS NULL OR track_length_seconds IS NULL))
                      OR (event_type <> 'listen' AND (played_ratio_pct IS NOT NULL OR track_length_seconds IS NOT NULL))))::BIGINT AS structural_playback_mismatch,
  (count(*) FILTER (WHERE played_ratio_pct < 0))::BIGINT AS negative_played_ratio,
  (count(*) FILTER (WHERE track_length_seconds < 0))::BIGINT AS negative_track_length,
  (count(*) FILTER (WHERE event_type = 'listen' AND played_ratio_pct > 100))::BIGINT AS played_ratio_over_100,
  (count(*) FILTER (WHERE event_type = 'listen' AND track_length_seconds <= 0))::BIGINT AS nonpositive_track_length,
  (count(*) FILTER (WHERE event_type = 'listen' AND track_length_seconds > 14400))::BIGINT AS track_length_over_4h,
  (count(*) FILTER (WHERE event_type = 'listen' AND track_length_seconds::DOUBLE * played_ratio_pct::DOUBLE / 100 > track_length_seconds))::BIGINT AS played_seconds_over_track_length,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM multi_event))::BIGINT AS unique_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM multi_event)))::BIGINT AS exact_duplicate_rows
FROM multi_event
