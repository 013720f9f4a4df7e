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
  WHERE NOT b.is_bot_session)
SELECT * FROM clean
