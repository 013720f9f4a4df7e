WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes), mart AS (WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, u AS (SELECT uid, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::BIGINT AS organic_likes,
  (count(*) FILTER (WHERE is_organic = 0))::BIGINT AS algo_likes FROM lk GROUP BY uid)
SELECT *, CASE WHEN total_likes < 5 THEN 'Cold' WHEN organic_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Explorer'
  WHEN algo_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Passive' ELSE 'Mixed' END AS segment FROM u)
SELECT 'users_match' AS "check", ((SELECT count(*) FROM mart) = (SELECT count(DISTINCT uid) FROM lk) AND (SELECT count(*) FROM mart) = (SELECT count(DISTINCT uid) FROM mart)) AS passed, ((SELECT count(*) FROM mart))::DOUBLE AS actual, ((SELECT count(DISTINCT uid) FROM lk))::DOUBLE AS expected
UNION ALL SELECT 'user_interactions_match' AS "check", (((SELECT coalesce(sum(total_likes), 0) FROM mart)) = ((SELECT count(*) FROM lk))) AS passed, ((SELECT coalesce(sum(total_likes), 0) FROM mart))::DOUBLE AS actual, ((SELECT count(*) FROM lk))::DOUBLE AS expected
UNION ALL SELECT 'user_like_split_matches' AS "check", (((SELECT coalesce(sum(organic_likes + algo_likes), 0) FROM mart)) = ((SELECT coalesce(sum(total_likes), 0) FROM mart))) AS passed, ((SELECT coalesce(sum(organic_likes + algo_likes), 0) FROM mart))::DOUBLE AS actual, ((SELECT coalesce(sum(total_likes), 0) FROM mart))::DOUBLE AS expected
UNION ALL SELECT 'user_organic_matches' AS "check", (((SELECT coalesce(sum(organic_likes), 0) FROM mart)) = ((SELECT count(*) FILTER (WHERE is_organic = 1) FROM lk))) AS passed, ((SELECT coalesce(sum(organic_likes), 0) FROM mart))::DOUBLE AS actual, ((SELECT count(*) FILTER (WHERE is_organic = 1) FROM lk))::DOUBLE AS expected
