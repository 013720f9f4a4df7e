SELECT item_id, (count(DISTINCT track_length_seconds) + (count(*) FILTER (WHERE track_length_seconds IS NULL) > 0)::INT)::BIGINT AS n_lengths
FROM multi_event WHERE event_type = 'listen'
GROUP BY item_id
HAVING count(DISTINCT track_length_seconds) + (count(*) FILTER (WHERE track_length_seconds IS NULL) > 0)::INT > 1
