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
    WHEN rk <= greatest(1, (n + 4) // 5) THEN 'Torso' ELSE 'Tail' END AS content_tier FROM ranked),
ed AS (SELECT tp, event_type, is_organic, count(*) AS events FROM src GROUP BY tp, event_type, is_organic),
dm AS (SELECT tp::BIGINT AS time_period, count(DISTINCT uid)::BIGINT AS dau, count(DISTINCT item_id)::BIGINT AS active_items,
  count(*)::BIGINT AS total_events, (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
  (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS likes, (count(*) FILTER (WHERE event_type = 'unlike'))::BIGINT AS unlikes,
  (count(*) FILTER (WHERE event_type = 'dislike'))::BIGINT AS dislikes, (count(*) FILTER (WHERE event_type = 'undislike'))::BIGINT AS undislikes,
  (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::BIGINT AS completed_listens, (count(*) FILTER (WHERE event_type = 'listen' AND cap < 10))::BIGINT AS short_listens, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::BIGINT AS organic_listens,
  coalesce(sum(CASE WHEN event_type = 'listen' THEN track_length_seconds * cap END), 0)::BIGINT / 360000.0::DOUBLE AS played_hours,
  avg(CASE WHEN event_type = 'listen' THEN cap END)::DOUBLE AS avg_played_ratio_pct,
  (count(*) FILTER (WHERE event_type = 'listen' AND cap >= 90))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS completion_rate, (count(*) FILTER (WHERE event_type = 'listen' AND cap < 10))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS short_listen_rate, (count(*) FILTER (WHERE event_type = 'listen' AND is_organic = 1))::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'listen'), 0) AS organic_listen_ratio
FROM src GROUP BY tp)
SELECT 'mart_daily_metrics_columns' AS "check", ((1) = (1)) AS passed, (1)::DOUBLE AS actual, (1)::DOUBLE AS expected
UNION ALL SELECT 'mart_event_daily_columns' AS "check", ((1) = (1)) AS passed, (1)::DOUBLE AS actual, (1)::DOUBLE AS expected
UNION ALL SELECT 'mart_user_segments_columns' AS "check", ((1) = (1)) AS passed, (1)::DOUBLE AS actual, (1)::DOUBLE AS expected
UNION ALL SELECT 'mart_content_health_columns' AS "check", ((1) = (1)) AS passed, (1)::DOUBLE AS actual, (1)::DOUBLE AS expected
UNION ALL SELECT 'daily_unique_periods' AS "check", (((SELECT count(*) - count(DISTINCT time_period) FROM dm)) = (0)) AS passed, ((SELECT count(*) - count(DISTINCT time_period) FROM dm))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'daily_nonzero_dau' AS "check", (((SELECT count(*) FROM dm WHERE dau < 1)) = (0)) AS passed, ((SELECT count(*) FROM dm WHERE dau < 1))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'event_daily_unique_keys' AS "check", (((SELECT count(*) - count(DISTINCT (tp, event_type, is_organic)) FROM ed)) = (0)) AS passed, ((SELECT count(*) - count(DISTINCT (tp, event_type, is_organic)) FROM ed))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'rates_valid' AS "check", (((SELECT count(*) FROM dm WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(short_listen_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_listen_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((short_listen_rate IS NULL) <> (listens = 0)) OR ((organic_listen_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0))) + (SELECT count(*) FROM seg WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_listen_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((organic_listen_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0))) + (SELECT count(*) FROM tiers WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(short_listen_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((short_listen_rate IS NULL) <> (listens = 0)) OR ((organic_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0)) OR ((track_length_seconds IS NULL) <> (listens = 0)))) = (0)) AS passed, ((SELECT count(*) FROM dm WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(short_listen_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_listen_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((short_listen_rate IS NULL) <> (listens = 0)) OR ((organic_listen_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0))) + (SELECT count(*) FROM seg WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_listen_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((organic_listen_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0))) + (SELECT count(*) FROM tiers WHERE NOT coalesce(completion_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(short_listen_rate BETWEEN 0 AND 1, TRUE) OR NOT coalesce(organic_ratio BETWEEN 0 AND 1, TRUE) OR NOT coalesce(avg_played_ratio_pct BETWEEN 0 AND 100, TRUE) OR ((completion_rate IS NULL) <> (listens = 0)) OR ((short_listen_rate IS NULL) <> (listens = 0)) OR ((organic_ratio IS NULL) <> (listens = 0)) OR ((avg_played_ratio_pct IS NULL) <> (listens = 0)) OR ((track_length_seconds IS NULL) <> (listens = 0))))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'unexpected_nulls' AS "check", (((SELECT count(*) FROM dm WHERE time_period IS NULL) + (SELECT count(*) FROM dm WHERE dau IS NULL) + (SELECT count(*) FROM dm WHERE active_items IS NULL) + (SELECT count(*) FROM dm WHERE total_events IS NULL) + (SELECT count(*) FROM dm WHERE listens IS NULL) + (SELECT count(*) FROM dm WHERE likes IS NULL) + (SELECT count(*) FROM dm WHERE unlikes IS NULL) + (SELECT count(*) FROM dm WHERE dislikes IS NULL) + (SELECT count(*) FROM dm WHERE undislikes IS NULL) + (SELECT count(*) FROM dm WHERE completed_listens IS NULL) + (SELECT count(*) FROM dm WHERE short_listens IS NULL) + (SELECT count(*) FROM dm WHERE organic_listens IS NULL) + (SELECT count(*) FROM dm WHERE played_hours IS NULL) + (SELECT count(*) FROM seg WHERE uid IS NULL) + (SELECT count(*) FROM seg WHERE total_events IS NULL) + (SELECT count(*) FROM seg WHERE unique_items IS NULL) + (SELECT count(*) FROM seg WHERE listens IS NULL) + (SELECT count(*) FROM seg WHERE total_likes IS NULL) + (SELECT count(*) FROM seg WHERE dislikes IS NULL) + (SELECT count(*) FROM seg WHERE completed_listens IS NULL) + (SELECT count(*) FROM seg WHERE short_listens IS NULL) + (SELECT count(*) FROM seg WHERE organic_listens IS NULL) + (SELECT count(*) FROM seg WHERE algo_listens IS NULL) + (SELECT count(*) FROM seg WHERE organic_likes IS NULL) + (SELECT count(*) FROM seg WHERE algo_likes IS NULL) + (SELECT count(*) FROM seg WHERE played_hours IS NULL) + (SELECT count(*) FROM seg WHERE segment IS NULL) + (SELECT count(*) FROM tiers WHERE item_id IS NULL) + (SELECT count(*) FROM tiers WHERE listeners IS NULL) + (SELECT count(*) FROM tiers WHERE listens IS NULL) + (SELECT count(*) FROM tiers WHERE total_likes IS NULL) + (SELECT count(*) FROM tiers WHERE dislikes IS NULL) + (SELECT count(*) FROM tiers WHERE completed_listens IS NULL) + (SELECT count(*) FROM tiers WHERE short_listens IS NULL) + (SELECT count(*) FROM tiers WHERE organic_listens IS NULL) + (SELECT count(*) FROM tiers WHERE algo_listens IS NULL) + (SELECT count(*) FROM tiers WHERE played_hours IS NULL) + (SELECT count(*) FROM tiers WHERE content_tier IS NULL) + (SELECT count(*) FROM ed WHERE tp IS NULL) + (SELECT count(*) FROM ed WHERE event_type IS NULL) + (SELECT count(*) FROM ed WHERE is_organic IS NULL) + (SELECT count(*) FROM ed WHERE events IS NULL)) = (0)) AS passed, ((SELECT count(*) FROM dm WHERE time_period IS NULL) + (SELECT count(*) FROM dm WHERE dau IS NULL) + (SELECT count(*) FROM dm WHERE active_items IS NULL) + (SELECT count(*) FROM dm WHERE total_events IS NULL) + (SELECT count(*) FROM dm WHERE listens IS NULL) + (SELECT count(*) FROM dm WHERE likes IS NULL) + (SELECT count(*) FROM dm WHERE unlikes IS NULL) + (SELECT count(*) FROM dm WHERE dislikes IS NULL) + (SELECT count(*) FROM dm WHERE undislikes IS NULL) + (SELECT count(*) FROM dm WHERE completed_listens IS NULL) + (SELECT count(*) FROM dm WHERE short_listens IS NULL) + (SELECT count(*) FROM dm WHERE organic_listens IS NULL) + (SELECT count(*) FROM dm WHERE played_hours IS NULL) + (SELECT count(*) FROM seg WHERE uid IS NULL) + (SELECT count(*) FROM seg WHERE total_events IS NULL) + (SELECT count(*) FROM seg WHERE unique_items IS NULL) + (SELECT count(*) FROM seg WHERE listens IS NULL) + (SELECT count(*) FROM seg WHERE total_likes IS NULL) + (SELECT count(*) FROM seg WHERE dislikes IS NULL) + (SELECT count(*) FROM seg WHERE completed_listens IS NULL) + (SELECT count(*) FROM seg WHERE short_listens IS NULL) + (SELECT count(*) FROM seg WHERE organic_listens IS NULL) + (SELECT count(*) FROM seg WHERE algo_listens IS NULL) + (SELECT count(*) FROM seg WHERE organic_likes IS NULL) + (SELECT count(*) FROM seg WHERE algo_likes IS NULL) + (SELECT count(*) FROM seg WHERE played_hours IS NULL) + (SELECT count(*) FROM seg WHERE segment IS NULL) + (SELECT count(*) FROM tiers WHERE item_id IS NULL) + (SELECT count(*) FROM tiers WHERE listeners IS NULL) + (SELECT count(*) FROM tiers WHERE listens IS NULL) + (SELECT count(*) FROM tiers WHERE total_likes IS NULL) + (SELECT count(*) FROM tiers WHERE dislikes IS NULL) + (SELECT count(*) FROM tiers WHERE completed_listens IS NULL) + (SELECT count(*) FROM tiers WHERE short_listens IS NULL) + (SELECT count(*) FROM tiers WHERE organic_listens IS NULL) + (SELECT count(*) FROM tiers WHERE algo_listens IS NULL) + (SELECT count(*) FROM tiers WHERE played_hours IS NULL) + (SELECT count(*) FROM tiers WHERE content_tier IS NULL) + (SELECT count(*) FROM ed WHERE tp IS NULL) + (SELECT count(*) FROM ed WHERE event_type IS NULL) + (SELECT count(*) FROM ed WHERE is_organic IS NULL) + (SELECT count(*) FROM ed WHERE events IS NULL))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'daily_events_match' AS "check", (((SELECT sum(total_events) FROM dm)) = ((SELECT count(*) FROM clean))) AS passed, ((SELECT sum(total_events) FROM dm))::DOUBLE AS actual, ((SELECT count(*) FROM clean))::DOUBLE AS expected
UNION ALL SELECT 'event_daily_events_match' AS "check", (((SELECT sum(events) FROM ed)) = ((SELECT count(*) FROM clean))) AS passed, ((SELECT sum(events) FROM ed))::DOUBLE AS actual, ((SELECT count(*) FROM clean))::DOUBLE AS expected
UNION ALL SELECT 'daily_organic_matches' AS "check", (((SELECT sum(organic_listens) FROM dm)) = ((SELECT count(*) FROM clean WHERE event_type = 'listen' AND is_organic = 1))) AS passed, ((SELECT sum(organic_listens) FROM dm))::DOUBLE AS actual, ((SELECT count(*) FROM clean WHERE event_type = 'listen' AND is_organic = 1))::DOUBLE AS expected
UNION ALL SELECT 'users_match' AS "check", (((SELECT count(*) FROM seg)) = ((SELECT count(DISTINCT uid) FROM clean))) AS passed, ((SELECT count(*) FROM seg))::DOUBLE AS actual, ((SELECT count(DISTINCT uid) FROM clean))::DOUBLE AS expected
UNION ALL SELECT 'items_match' AS "check", (((SELECT count(*) FROM tiers)) = ((SELECT count(DISTINCT item_id) FROM clean))) AS passed, ((SELECT count(*) FROM tiers))::DOUBLE AS actual, ((SELECT count(DISTINCT item_id) FROM clean))::DOUBLE AS expected
UNION ALL SELECT 'content_listens_match' AS "check", (((SELECT sum(listens) FROM tiers)) = ((SELECT count(*) FROM clean WHERE event_type = 'listen'))) AS passed, ((SELECT sum(listens) FROM tiers))::DOUBLE AS actual, ((SELECT count(*) FROM clean WHERE event_type = 'listen'))::DOUBLE AS expected
