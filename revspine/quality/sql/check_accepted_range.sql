WITH numbers(table_name, column_name, record_id, record_date, value) AS (
    SELECT 'raw_subscriptions', 'plan_price', subscription_id, start_date, plan_price FROM subscriptions
    UNION ALL SELECT 'raw_invoices', 'amount', invoice_id, invoice_date, amount FROM invoices
    UNION ALL SELECT 'raw_exchange_rates', 'rate_to_usd', currency, rate_date, rate_to_usd FROM rates
)
SELECT * FROM numbers WHERE value <= 0
