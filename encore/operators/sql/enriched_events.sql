WITH p99 AS (
  SELECT x AS length_p99 FROM (
    SELECT track_length_seconds AS x, row_number() OVER (ORDER BY track_length_seconds) - 1 AS pos, count(*) OVER () AS n
    FROM multi_event WHERE event_type = 'listen' AND track_length_seconds IS NOT NULL) WHERE pos = floor((n - 1) * 0.99 + 0.5)),
enriched AS (
  SELECT uid, "timestamp", item_id, is_organic, played_ratio_pct, track_length_seconds, event_type,
    "timestamp" // 86400 AS time_period, event_type = 'listen' AS is_listen,
    CASE WHEN event_type = 'listen' THEN track_length_seconds::DOUBLE * played_ratio_pct::DOUBLE / 100 END AS played_seconds_raw,
    CASE WHEN event_type = 'listen' THEN track_length_seconds::DOUBLE * (CASE WHEN played_ratio_pct < 0 THEN 0 WHEN played_ratio_pct > 100 THEN 100 ELSE played_ratio_pct END)::DOUBLE / 100 END AS played_seconds_capped,
    (uid IS NULL OR item_id IS NULL OR "timestamp" IS NULL OR is_organic IS NULL OR event_type IS NULL) AS anomaly_missing_core,
    ((event_type = 'listen' AND (played_ratio_pct IS NULL OR track_length_seconds IS NULL))
      OR (event_type <> 'listen' AND (played_ratio_pct IS NOT NULL OR track_length_seconds IS NOT NULL))) AS anomaly_playback_structure,
    is_organic NOT IN (0, 1) AS anomaly_invalid_is_organic,
    event_type NOT IN ('listen', 'like', 'unlike', 'dislike', 'undislike') AS anomaly_invalid_event_type,
    event_type = 'listen' AND played_ratio_pct < 0 AS anomaly_negative_ratio,
    event_type = 'listen' AND track_length_seconds < 0 AS anomaly_negative_length,
    event_type = 'listen' AND track_length_seconds <= 0 AS anomaly_nonpositive_length,
    event_type = 'listen' AND track_length_seconds > 14400 AS anomaly_hard_length,
    event_type = 'listen' AND played_ratio_pct > 100 AS anomaly_ratio_over_100,
    event_type = 'listen' AND track_length_seconds > (SELECT length_p99 FROM p99) AS review_long_track
  FROM (SELECT DISTINCT * FROM multi_event))
SELECT * FROM enriched
