SELECT track_length_seconds::BIGINT AS track_length_seconds, count(*)::BIGINT AS events
FROM multi_event WHERE event_type = 'listen' GROUP BY 1
