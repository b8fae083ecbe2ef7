WITH records(table_name, record_id, record_date, lacking) AS (
    SELECT 'raw_accounts', account_id, created_at::DATE, MAP {'account_id': account_id IS NULL} FROM raw_accounts
    UNION ALL
    SELECT 'raw_subscriptions', subscription_id, start_date,
           MAP {'subscription_id': subscription_id IS NULL, 'plan_interval': plan_interval IS NULL,
                'start_date': start_date IS NULL}
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_invoices', invoice_id, invoice_date,
           MAP {'invoice_id': invoice_id IS NULL, 'account_id': account_id IS NULL,
                'subscription_id': subscription_id IS NULL, 'currency': currency IS NULL, 'status': status IS NULL,
                'invoice_date': invoice_date IS NULL}
    FROM raw_invoices
    UNION ALL
    SELECT 'raw_exchange_rates', currency, rate_date, MAP {'rate_date': rate_date IS NULL, 'currency': currency IS NULL}
    FROM rates
)
SELECT table_name, required.key AS column_name, record_id, record_date
FROM (SELECT *, unnest(map_entries(lacking)) AS required FROM records)
WHERE required.value
