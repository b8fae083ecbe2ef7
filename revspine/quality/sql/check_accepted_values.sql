WITH unknown(column_name, value) AS (
    SELECT 'account_status', account_status FROM accounts WHERE account_status NOT IN ('active', 'cancelled', 'trial')
    UNION ALL
    SELECT 'plan_name', plan_name FROM subscriptions WHERE plan_name NOT IN ('starter', 'pro', 'enterprise')
    UNION ALL
    SELECT 'plan_interval', plan_interval FROM subscriptions WHERE plan_interval NOT IN ('monthly', 'annual')
    UNION ALL
    SELECT 'invoice_status', invoice_status FROM invoices WHERE invoice_status NOT IN ('paid', 'pending', 'failed')
)
SELECT column_name, value, count(*) AS row_count FROM unknown GROUP BY ALL
