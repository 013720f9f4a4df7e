WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes), mart AS (WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
, i AS (SELECT item_id, count(*)::BIGINT AS total_likes, (count(*) FILTER (WHERE is_organic = 1))::DOUBLE / count(*) AS organic_ratio FROM lk GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_likes DESC, item_id ASC) AS rk, count(*) OVER () AS n FROM i)
SELECT item_id, total_likes, organic_ratio, CASE WHEN rk <= greatest(1, (n + 99) // 100) THEN 'Head'
  WHEN rk <= greatest(1, (n + 4) // 5) THEN 'Torso' ELSE 'Tail' END AS content_tier FROM r), n AS (SELECT count(*) AS n FROM mart)
SELECT 'tier_labels_known' AS "check", (((SELECT count(*) FROM mart WHERE content_tier NOT IN ('Head', 'Torso', 'Tail') OR content_tier IS NULL)) = (0)) AS passed, ((SELECT count(*) FROM mart WHERE content_tier NOT IN ('Head', 'Torso', 'Tail') OR content_tier IS NULL))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'tier_head_size' AS "check", (((SELECT count(*) FROM mart WHERE content_tier = 'Head')) = ((SELECT greatest(1, (n + 99) // 100) FROM n))) AS passed, ((SELECT count(*) FROM mart WHERE content_tier = 'Head'))::DOUBLE AS actual, ((SELECT greatest(1, (n + 99) // 100) FROM n))::DOUBLE AS expected
UNION ALL SELECT 'tier_torso_size' AS "check", (((SELECT count(*) FROM mart WHERE content_tier = 'Torso')) = ((SELECT greatest(1, (n + 4) // 5) - greatest(1, (n + 99) // 100) FROM n))) AS passed, ((SELECT count(*) FROM mart WHERE content_tier = 'Torso'))::DOUBLE AS actual, ((SELECT greatest(1, (n + 4) // 5) - greatest(1, (n + 99) // 100) FROM n))::DOUBLE AS expected
UNION ALL SELECT 'tier_tail_size' AS "check", (((SELECT count(*) FROM mart WHERE content_tier = 'Tail')) = ((SELECT n - greatest(1, (n + 4) // 5) FROM n))) AS passed, ((SELECT count(*) FROM mart WHERE content_tier = 'Tail'))::DOUBLE AS actual, ((SELECT n - greatest(1, (n + 4) // 5) FROM n))::DOUBLE AS expected
