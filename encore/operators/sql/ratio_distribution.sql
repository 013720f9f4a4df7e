SELECT played_ratio_pct::BIGINT AS played_ratio_pct, count(*)::BIGINT AS events
FROM multi_event WHERE event_type = 'listen' GROUP BY 1
