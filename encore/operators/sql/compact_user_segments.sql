WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, u AS (SELECT uid, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::BIGINT AS organic_likes,
  (count(*) FILTER (WHERE is_organic = 0))::BIGINT AS algo_likes FROM lk GROUP BY uid)
SELECT *, CASE WHEN total_likes < 5 THEN 'Cold' WHEN organic_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Explorer'
  WHEN algo_likes::DOUBLE / total_likes > 0.7::DOUBLE THEN 'Passive' ELSE 'Mixed' END AS segment FROM u
