WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, i AS (SELECT item_id, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::DOUBLE / count(*) AS organic_ratio FROM lk GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_likes DESC, item_id ASC) AS rk, count(*) OVER () AS n FROM i)
SELECT item_id, total_likes, organic_ratio, CASE WHEN rk <= greatest(1, (n + 99) // 100) THEN 'Head'
  WHEN rk <= greatest(1, (n + 4) // 5) THEN 'Torso' ELSE 'Tail' END AS content_tier FROM r
