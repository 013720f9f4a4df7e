WITH f AS (
  SELECT CASE WHEN event_type IN ('like', 'unlike') THEN 'like' ELSE 'dislike' END AS family, uid, item_id, "timestamp", event_type
  FROM multi_event WHERE event_type IN ('like', 'unlike', 'dislike', 'undislike')),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(event_type) OVER w AS prev
  FROM f WINDOW w AS (PARTITION BY family, uid, item_id ORDER BY "timestamp" ASC NULLS FIRST, event_type))
SELECT fam.family,
  (SELECT count(*) FROM o WHERE o.family = fam.family AND rn = 1 AND event_type IN ('unlike', 'undislike'))::BIGINT AS first_is_reversal,
  (SELECT count(*) FROM o WHERE o.family = fam.family AND prev = event_type)::BIGINT AS repeated_same_transition
FROM (VALUES ('like'), ('dislike')) fam(family)
