WITH l AS (SELECT played_ratio_pct r, track_length_seconds x FROM multi_event WHERE event_type = 'listen'),
rr AS (SELECT r, row_number() OVER (ORDER BY r) - 1 AS pos, count(*) OVER () AS n FROM l WHERE r IS NOT NULL),
xr AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS pos, count(*) OVER () AS n FROM l WHERE x IS NOT NULL)
SELECT
  min(r)::BIGINT AS ratio_min, quantile_cont(r, 0.5)::DOUBLE AS ratio_median, avg(r)::DOUBLE AS ratio_mean,
  (SELECT r FROM rr WHERE pos = floor((n - 1) * 0.99 + 0.5))::BIGINT AS ratio_p99, max(r)::BIGINT AS ratio_max,
  min(x)::BIGINT AS length_min, quantile_cont(x, 0.5)::DOUBLE AS length_median, avg(x)::DOUBLE AS length_mean,
  (SELECT x FROM xr WHERE pos = floor((n - 1) * 0.99 + 0.5))::BIGINT AS length_p99, max(x)::BIGINT AS length_max
FROM l
