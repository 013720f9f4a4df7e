WITH f AS (
  SELECT CASE WHEN event_type IN ('like', 'unlike') THEN 'like' ELSE 'dislike' END AS family, uid, item_id, "timestamp", event_type
  FROM multi_event WHERE event_type IN ('like', 'unlike', 'dislike', 'undislike')),
o AS (SELECT *, row_number() OVER (PARTITION BY family, uid, item_id ORDER BY "timestamp" ASC NULLS FIRST, event_type) AS rn FROM f)
SELECT family, uid, item_id, "timestamp"::BIGINT AS first_timestamp FROM o WHERE rn = 1 AND event_type IN ('unlike', 'undislike')
