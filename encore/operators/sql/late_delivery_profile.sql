WITH base AS (SELECT DISTINCT * FROM multi_event),
late AS (SELECT l.*, EXISTS (SELECT 1 FROM base b WHERE b.uid IS NOT DISTINCT FROM l.uid AND b."timestamp" IS NOT DISTINCT FROM l."timestamp"
    AND b.item_id IS NOT DISTINCT FROM l.item_id AND b.is_organic IS NOT DISTINCT FROM l.is_organic
    AND b.played_ratio_pct IS NOT DISTINCT FROM l.played_ratio_pct AND b.track_length_seconds IS NOT DISTINCT FROM l.track_length_seconds
    AND b.event_type IS NOT DISTINCT FROM l.event_type) AS resent FROM multi_event_late l)
SELECT ("timestamp" // 86400)::BIGINT AS time_period, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE resent))::BIGINT AS resent_rows,
  (count(*) FILTER (WHERE NOT resent))::BIGINT AS new_rows,
  count(DISTINCT (uid, "timestamp", item_id, is_organic, played_ratio_pct, track_length_seconds, event_type)) FILTER (WHERE NOT resent)::BIGINT AS new_distinct_rows
FROM late GROUP BY 1
