WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'raw_subscriptions', 'account_id', account_id FROM subscriptions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'raw_invoices', 'account_id', account_id FROM invoices ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'raw_invoices', 'subscription_id', subscription_id
    FROM invoices ANTI JOIN subscriptions USING (subscription_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
