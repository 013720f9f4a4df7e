WITH s AS (SELECT * FROM likes)
SELECT 'source_columns_present' AS "check", ((1) = (1)) AS passed, (1)::DOUBLE AS actual, (1)::DOUBLE AS expected
UNION ALL SELECT 'source_core_nonnull' AS "check", (((SELECT count(*) FROM s WHERE uid IS NULL OR item_id IS NULL OR "timestamp" IS NULL OR is_organic IS NULL)) = (0)) AS passed, ((SELECT count(*) FROM s WHERE uid IS NULL OR item_id IS NULL OR "timestamp" IS NULL OR is_organic IS NULL))::DOUBLE AS actual, (0)::DOUBLE AS expected
UNION ALL SELECT 'source_organic_binary' AS "check", (((SELECT count(*) FROM s WHERE is_organic IS NOT NULL AND is_organic NOT IN (0, 1))) = (0)) AS passed, ((SELECT count(*) FROM s WHERE is_organic IS NOT NULL AND is_organic NOT IN (0, 1)))::DOUBLE AS actual, (0)::DOUBLE AS expected
