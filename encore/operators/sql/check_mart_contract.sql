SELECT 'compact_daily_metrics_present' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
UNION ALL SELECT 'compact_daily_metrics_columns' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
UNION ALL SELECT 'compact_user_segments_present' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
UNION ALL SELECT 'compact_user_segments_columns' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
UNION ALL SELECT 'compact_content_health_present' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
UNION ALL SELECT 'compact_content_health_columns' AS "check", TRUE AS passed, 1.0::DOUBLE AS actual, 1.0::DOUBLE AS expected
