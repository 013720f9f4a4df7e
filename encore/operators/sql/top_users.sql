WITH a AS (SELECT
  uid,
  count(*)::BIGINT AS events,
  (count(DISTINCT item_id) + (count(*) FILTER (WHERE item_id IS NULL) > 0)::INT)::BIGINT AS unique_items,
  (count(*) FILTER (WHERE event_type = 'listen'))::BIGINT AS listens,
  (count(*) FILTER (WHERE event_type = 'like'))::BIGINT AS likes,
  (count(*) FILTER (WHERE event_type = 'dislike'))::BIGINT AS dislikes,
  (count(*) FILTER (WHERE played_ratio_pct >= 90))::BIGINT AS completed_listens,
  coalesce(sum(CASE WHEN event_type = 'listen' THEN track_length_seconds * (CASE WHEN played_ratio_pct < 0 THEN 0 WHEN played_ratio_pct > 100 THEN 100 ELSE played_ratio_pct END) END), 0)::BIGINT / 360000.0::DOUBLE AS played_hours
FROM multi_event
GROUP BY uid)
SELECT row_number() OVER (ORDER BY events DESC, uid ASC NULLS LAST)::INTEGER AS rank, * FROM a QUALIFY rank <= 10
