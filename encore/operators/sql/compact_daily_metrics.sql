WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
SELECT ("timestamp" // 86400)::BIGINT AS time_period, count(DISTINCT uid)::BIGINT AS dau, count(*)::BIGINT AS total_interactions,
  (count(*) FILTER (WHERE is_organic = 1))::DOUBLE / count(*) AS organic_ratio
FROM lk GROUP BY 1
