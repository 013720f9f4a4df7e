WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
SELECT count(*)::BIGINT AS like_interactions, count(DISTINCT uid)::BIGINT AS like_users, count(DISTINCT item_id)::BIGINT AS like_items,
  (count(*) FILTER (WHERE is_organic = 1))::BIGINT AS organic_likes, count(DISTINCT "timestamp" // 86400)::BIGINT AS periods FROM lk
