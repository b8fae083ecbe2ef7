SELECT DATE '2025-06-15' AS as_of, layer, model, check_name, column_name, 'warn' AS severity, failures, passed
FROM (
    SELECT 'bronze' AS layer, * FROM (${staging_checks})
    UNION ALL SELECT 'silver', * FROM (${silver_record_checks})
    UNION ALL SELECT 'silver', * FROM (${silver_monthly_checks})
    UNION ALL SELECT 'gold', * FROM (${mart_checks})
)
