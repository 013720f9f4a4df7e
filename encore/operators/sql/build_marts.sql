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
src AS (SELECT *, "timestamp" // 86400 AS tp, (CASE WHEN played_ratio_pct < 0 THEN 0 WHEN played_ratio_pct > 100 THEN 100 ELSE played_ratio_pct END) AS cap FROM clean),
users AS (
  SELECT uid, count(*)::BIGINT AS total_events, count(DISTINCT item_id)::BIGINT AS unique_items, (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
    (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS total_likes, (count(*) FILTER (WHERE event_type = 'dislike'))::BIGINT AS dislikes,
    (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::BIGINT AS completed_listens, (count(*) FILTER (WHERE event_type = 'listen' AND cap < 10))::BIGINT AS short_listens,
    (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::BIGINT AS organic_listens, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 0))::BIGINT AS algo_listens,
    (count(*) FILTER (WHERE event_type = 'like' AND is_organic = 1))::BIGINT AS organic_likes,
    (count(*) FILTER (WHERE event_type = 'like' AND is_organic = 0))::BIGINT AS algo_likes,
    coalesce(sum(CASE WHEN event_type = 'listen' THEN track_length_seconds * cap END), 0)::BIGINT / 360000.0::DOUBLE AS played_hours,
    avg(CASE WHEN event_type = 'listen' THEN cap END)::DOUBLE AS avg_played_ratio_pct,
    (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS completion_rate, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS organic_listen_ratio
  FROM src GROUP BY uid),
seg AS (
  SELECT *, CASE WHEN total_likes < 5 THEN 'Cold'
    WHEN organic_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Explorer'
    WHEN algo_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Passive' ELSE 'Mixed' END AS segment FROM users),
items AS (
  SELECT item_id, count(DISTINCT uid) FILTER (WHERE event_type = 'listen')::BIGINT AS listeners, (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
    (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS total_likes, (count(*) FILTER (WHERE event_type = 'dislike'))::BIGINT AS dislikes,
    (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::BIGINT AS completed_listens, (count(*) FILTER (WHERE event_type = 'listen' AND cap < 10))::BIGINT AS short_listens, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::BIGINT AS organic_listens,
    (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 0))::BIGINT AS algo_listens,
    coalesce(sum(CASE WHEN event_type = 'listen' THEN track_length_seconds * cap END), 0)::BIGINT / 360000.0::DOUBLE AS played_hours,
    avg(CASE WHEN event_type = 'listen' THEN cap END)::DOUBLE AS avg_played_ratio_pct,
    max(CASE WHEN event_type = 'listen' THEN track_length_seconds END)::BIGINT AS track_length_seconds,
    (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS completion_rate, (count(*) FILTER (WHERE event_type = 'listen' AND cap < 10))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS short_listen_rate, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS organic_ratio
  FROM src GROUP BY item_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_likes DESC, item_id ASC) AS rk, count(*) OVER () AS n FROM items),
tiers AS (
  SELECT * EXCLUDE (rk, n), CASE WHEN rk <= greatest(1, (n + 99) // 100) THEN 'Head'
    WHEN rk <= greatest(1, (n + 4) // 5) THEN 'Torso' ELSE 'Tail' END AS content_tier FROM ranked)
SELECT mart, rows::BIGINT AS rows, columns::INTEGER AS columns FROM (
  SELECT 'mart_daily_metrics' AS mart, (SELECT count(DISTINCT tp) FROM src) AS rows, 17 AS columns
  UNION ALL SELECT 'mart_event_daily', (SELECT count(*) FROM (SELECT DISTINCT tp, event_type, is_organic FROM src)), 6
  UNION ALL SELECT 'mart_user_segments', (SELECT count(*) FROM seg), 17
  UNION ALL SELECT 'mart_content_health', (SELECT count(*) FROM tiers), 16)
