WITH ids(table_name, record_id, row_count, version_count) AS (
    SELECT 'raw_accounts', account_id, count(*), count(DISTINCT r) FROM raw_accounts r GROUP BY ALL
    UNION ALL
    SELECT 'raw_subscriptions', subscription_id, count(*), count(DISTINCT r) FROM raw_subscriptions r GROUP BY ALL
    UNION ALL
    SELECT 'raw_invoices', invoice_id, count(*), count(DISTINCT r) FROM raw_invoices r GROUP BY ALL
)
SELECT * FROM ids WHERE record_id IS NOT NULL AND row_count > 1
