WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes), d AS (WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
SELECT ("timestamp" // 86400)::BIGINT AS time_period, count(DISTINCT uid)::BIGINT AS dau, count(*)::BIGINT AS total_interactions,
  (count(*) FILTER (WHERE is_organic = 1))::DOUBLE / count(*) AS organic_ratio
FROM lk GROUP BY 1), u AS (WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, u AS (SELECT uid, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::BIGINT AS organic_likes,
  (count(*) FILTER (WHERE is_organic = 0))::BIGINT AS algo_likes FROM lk GROUP BY uid)
SELECT *, CASE WHEN total_likes < 5 THEN 'Cold' WHEN organic_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Explorer'
  WHEN algo_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Passive' ELSE 'Mixed' END AS segment FROM u), c AS (WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, i AS (SELECT item_id, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::DOUBLE / count(*) AS organic_ratio FROM lk GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_likes DESC, item_id ASC) AS rk, count(*) OVER () AS n FROM i)
SELECT item_id, total_likes, organic_ratio, CASE WHEN rk <= greatest(1, (n + 99) // 100) THEN 'Head'
  WHEN rk <= greatest(1, (n + 4) // 5) THEN 'Torso' ELSE 'Tail' END AS content_tier FROM r)
SELECT 'no_mart_nulls' AS "check", (((SELECT count(*) FROM d WHERE time_period IS NULL) + (SELECT count(*) FROM d WHERE dau IS NULL) + (SELECT count(*) FROM d WHERE total_interactions IS NULL) + (SELECT count(*) FROM d WHERE organic_ratio IS NULL) + (SELECT count(*) FROM u WHERE uid IS NULL) + (SELECT count(*) FROM u WHERE total_likes IS NULL) + (SELECT count(*) FROM u WHERE organic_likes IS NULL) + (SELECT count(*) FROM u WHERE algo_likes IS NULL) + (SELECT count(*) FROM u WHERE segment IS NULL) + (SELECT count(*) FROM c WHERE item_id IS NULL) + (SELECT count(*) FROM c WHERE total_likes IS NULL) + (SELECT count(*) FROM c WHERE organic_ratio IS NULL) + (SELECT count(*) FROM c WHERE content_tier IS NULL)) = (0)) AS passed, ((SELECT count(*) FROM d WHERE time_period IS NULL) + (SELECT count(*) FROM d WHERE dau IS NULL) + (SELECT count(*) FROM d WHERE total_interactions IS NULL) + (SELECT count(*) FROM d WHERE organic_ratio IS NULL) + (SELECT count(*) FROM u WHERE uid IS NULL) + (SELECT count(*) FROM u WHERE total_likes IS NULL) + (SELECT count(*) FROM u WHERE organic_likes IS NULL) + (SELECT count(*) FROM u WHERE algo_likes IS NULL) + (SELECT count(*) FROM u WHERE segment IS NULL) + (SELECT count(*) FROM c WHERE item_id IS NULL) + (SELECT count(*) FROM c WHERE total_likes IS NULL) + (SELECT count(*) FROM c WHERE organic_ratio IS NULL) + (SELECT count(*) FROM c WHERE content_tier IS NULL))::DOUBLE AS actual, (0)::DOUBLE AS expected
