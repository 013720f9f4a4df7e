WITH raw AS (SELECT * FROM multi_event),
p99 AS (
  SELECT x AS length_p99 FROM (
    SELECT track_length_seconds AS x, row_number() OVER (ORDER BY track_length_seconds) - 1 AS pos, count(*) OVER () AS n
    FROM raw WHERE event_type = 'listen' AND track_length_seconds IS NOT NULL) WHERE pos = floor((n - 1) * 0.99 + 0.5)),
valid AS (
  SELECT * FROM (SELECT DISTINCT * FROM raw)
  WHERE NOT coalesce(
    (uid IS NULL OR item_id IS NULL OR "timestamp" IS NULL OR is_organic IS NULL OR event_type IS NULL)
    OR ((event_type = 'listen' AND (played_ratio_pct IS NULL OR track_length_seconds IS NULL))
        OR (event_type <> 'listen' AND (played_ratio_pct IS NOT NULL OR track_length_seconds IS NOT NULL)))
    OR is_organic NOT IN (0, 1)
    OR event_type NOT IN ('listen', 'like', 'unlike', 'dislike', 'undislike')
    OR (event_type = 'listen' AND played_ratio_pct < 0)
    OR (event_type = 'listen' AND track_length_seconds < 0)
    OR (event_type = 'listen' AND track_length_seconds <= 0)
    OR (event_type = 'listen' AND track_length_seconds > 14400), TRUE)),
bins AS (
  SELECT uid, "timestamp", count(*) AS events_in_5s, count(DISTINCT item_id) AS unique_items_in_5s,
    count(DISTINCT event_type) AS event_types_in_5s, count(*) > 100 AS is_bot_session, count(*) BETWEEN 21 AND 100 AS is_offline_sync
  FROM valid GROUP BY uid, "timestamp"),
clean AS (
  SELECT v.uid, v."timestamp", v.item_id, v.is_organic, v.played_ratio_pct, v.track_length_seconds, v.event_type,
    b.events_in_5s, b.unique_items_in_5s, b.event_types_in_5s, b.is_bot_session, b.is_offline_sync,
    v.uid IN (SELECT uid FROM bins WHERE is_bot_session) AS is_suspected_bot_user,
    v."timestamp" // 86400 AS time_period,
    v.event_type = 'listen' AS is_listen,
    v.event_type = 'listen' AND v.played_ratio_pct > 100 AS is_replayed_over_100pct,
    v.event_type = 'listen' AND v.track_length_seconds > (SELECT length_p99 FROM p99) AS is_long_content,
    CASE WHEN v.event_type = 'listen' THEN v.track_length_seconds::DOUBLE * v.played_ratio_pct::DOUBLE / 100 END AS played_seconds_raw,
    CASE WHEN v.event_type = 'listen' THEN v.track_length_seconds::DOUBLE * (CASE WHEN v.played_ratio_pct < 0 THEN 0 WHEN v.played_ratio_pct > 100 THEN 100 ELSE v.played_ratio_pct END)::DOUBLE / 100 END AS played_seconds_capped,
    NOT (b.is_bot_session OR b.is_offline_sync) AS sequence_eligible
  FROM valid v JOIN bins b ON v.uid = b.uid AND v."timestamp" = b."timestamp"
  WHERE NOT b.is_bot_session),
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
  FROM (SELECT DISTINCT * FROM multi_event)),
ra AS (SELECT * FROM enriched WHERE coalesce(anomaly_missing_core, FALSE) OR coalesce(anomaly_playback_structure, FALSE) OR coalesce(anomaly_invalid_is_organic, FALSE) OR coalesce(anomaly_invalid_event_type, FALSE) OR coalesce(anomaly_negative_ratio, FALSE) OR coalesce(anomaly_negative_length, FALSE) OR coalesce(anomaly_nonpositive_length, FALSE) OR coalesce(anomaly_hard_length, FALSE) OR coalesce(anomaly_ratio_over_100, FALSE) OR coalesce(review_long_track, FALSE)),
acts AS (
  SELECT uid, item_id, CASE WHEN event_type IN ('like', 'unlike') THEN 'like' ELSE 'dislike' END AS state_family,
    "timestamp", event_type IN ('like', 'dislike') AS v, is_offline_sync
  FROM clean WHERE event_type <> 'listen'),
sbins AS (
  SELECT uid, item_id, state_family, "timestamp" AS state_timestamp, "timestamp" // 86400 AS valid_from_day,
    bool_and(v) AS state_value, FALSE AS is_synthetic, bool_or(is_offline_sync) AS is_offline_sync
  FROM acts GROUP BY uid, item_id, state_family, "timestamp" HAVING bool_and(v) = bool_or(v)),
firsts AS (SELECT uid, item_id, state_family, arg_min(state_value, state_timestamp) AS f FROM sbins GROUP BY ALL),
cand AS (
  SELECT * FROM sbins
  UNION ALL
  SELECT uid, item_id, state_family, -1, -1, TRUE, TRUE, FALSE FROM firsts WHERE NOT f),
ordered AS (SELECT *, lag(state_value) OVER (PARTITION BY uid, item_id, state_family ORDER BY state_timestamp) AS prev FROM cand),
transitions AS (
  SELECT uid, item_id, state_family, state_timestamp::BIGINT AS state_timestamp, valid_from_day::BIGINT AS valid_from_day,
    state_value, is_synthetic, is_offline_sync,
    CASE WHEN state_family = 'like' THEN (CASE WHEN state_value THEN 'like' ELSE 'unlike' END)
         ELSE (CASE WHEN state_value THEN 'dislike' ELSE 'undislike' END) END AS normalized_event_type,
    NOT (is_offline_sync OR is_synthetic) AS sequence_eligible
  FROM ordered WHERE prev IS NULL OR prev <> state_value),
daily AS (
  SELECT uid, item_id, state_family, valid_from_day, arg_max(state_value, state_timestamp) AS state_at_end_of_day,
    max(state_timestamp) AS last_state_timestamp, bool_or(is_synthetic) AS contains_synthetic_transition,
    bool_or(is_offline_sync) AS contains_offline_sync_transition
  FROM transitions GROUP BY uid, item_id, state_family, valid_from_day),
latest AS (
  SELECT uid, item_id,
    coalesce(arg_max(state_value, state_timestamp) FILTER (WHERE state_family = 'like'), FALSE) AS is_liked,
    coalesce(arg_max(state_value, state_timestamp) FILTER (WHERE state_family = 'dislike'), FALSE) AS is_disliked,
    bool_or(state_family = 'like') AS like_state_observed, bool_or(state_family = 'dislike') AS dislike_state_observed,
    max(state_timestamp) AS last_state_timestamp
  FROM transitions GROUP BY uid, item_id)
SELECT name AS table_name, rows::BIGINT AS rows FROM (
  SELECT 'enriched_events' AS name, (SELECT count(*) FROM (SELECT DISTINCT * FROM multi_event)) AS rows
  UNION ALL SELECT 'row_anomalies', (SELECT count(*) FROM ra)
  UNION ALL SELECT 'anomaly_summary', 20
  UNION ALL SELECT 'velocity_bins', (SELECT count(*) FROM bins)
  UNION ALL SELECT 'clean_events', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'cleaning_summary', 6
  UNION ALL SELECT 'state_transitions', (SELECT count(*) FROM transitions)
  UNION ALL SELECT 'daily_state_snapshot', (SELECT count(*) FROM daily)
  UNION ALL SELECT 'latest_state_snapshot', (SELECT count(*) FROM latest))
