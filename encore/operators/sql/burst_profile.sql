WITH b AS (SELECT count(*) AS events FROM multi_event GROUP BY uid, "timestamp"),
r AS (SELECT events, row_number() OVER (ORDER BY events) - 1 AS pos, count(*) OVER () AS n FROM b)
SELECT (SELECT events FROM r WHERE pos = floor((n - 1) * 0.999 + 0.5))::BIGINT AS p999,
  max(events)::BIGINT AS max, (count(*) FILTER (WHERE events > 20))::BIGINT AS bins_over_20,
  (count(*) FILTER (WHERE events > 100))::BIGINT AS bins_over_100
FROM b
