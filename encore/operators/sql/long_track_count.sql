WITH x AS (SELECT track_length_seconds x FROM multi_event WHERE event_type = 'listen' AND track_length_seconds IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS pos, count(*) OVER () AS n FROM x),
p AS (SELECT x AS length_p99 FROM r WHERE pos = floor((n - 1) * 0.99 + 0.5))
SELECT p.length_p99::BIGINT AS length_p99, (SELECT count(*) FROM x WHERE x.x > p.length_p99)::BIGINT AS long_track_listens FROM p
