WITH layouts(table_name, names, kinds, row_count) AS (
    SELECT *, CASE table_name
                  WHEN 'raw_accounts' THEN (SELECT count(*) FROM raw_accounts)
                  WHEN 'raw_subscriptions' THEN (SELECT count(*) FROM raw_subscriptions)
                  ELSE (SELECT count(*) FROM raw_invoices)
              END
    FROM csv_layouts
    UNION ALL
    SELECT 'raw_exchange_rates', ['rate_date', 'currency', 'rate_to_usd'], ['date', 'text', 'decimal'], count(*)
    FROM raw_exchange_rates
),
cells(table_name, column_name, value) AS (
    SELECT 'raw_accounts', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_subscriptions', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_subscriptions) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_invoices', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_invoices) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_exchange_rates', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_exchange_rates) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(kind = 'text', coalesce(sum(length(value)), 0), NULL)::BIGINT AS char_count,
       sum(if(kind = 'decimal', value, NULL)::DECIMAL(12, 6))::DECIMAL(22, 6) AS value_sum
FROM (SELECT table_name, unnest(names) AS column_name, unnest(kinds) AS kind, row_count FROM layouts)
LEFT JOIN (FROM cells WHERE value <> '') USING (table_name, column_name)
GROUP BY table_name, column_name, kind, row_count
