WITH bands(band_order, band) AS (VALUES (1, '0-9%'), (2, '10-49%'), (3, '50-89%'), (4, '90-100%'), (5, '>100%')),
l AS (
  SELECT CASE WHEN played_ratio_pct < 10 THEN '0-9%' WHEN played_ratio_pct < 50 THEN '10-49%'
              WHEN played_ratio_pct < 90 THEN '50-89%' WHEN played_ratio_pct <= 100 THEN '90-100%' ELSE '>100%' END AS band
  FROM multi_event WHERE event_type = 'listen')
SELECT b.band_order::INTEGER AS band_order, b.band, (SELECT count(*) FROM l WHERE l.band = b.band)::BIGINT AS events
FROM bands b
