WITH lk AS (SELECT uid::BIGINT AS uid, item_id::BIGINT AS item_id, "timestamp"::BIGINT AS "timestamp", is_organic::INTEGER AS is_organic FROM likes)
SELECT * FROM lk
