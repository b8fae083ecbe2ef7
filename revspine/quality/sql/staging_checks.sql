WITH counts(model, checks) AS (
    SELECT 'stg_raw_accounts', [
        ('not_null', 'account_id', count(*) - count(account_id)),
        ('unique', 'account_id',
         (SELECT count(account_id) FROM (SELECT account_id FROM accounts GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_values', 'account_status',
         count(DISTINCT account_status) FILTER (account_status NOT IN ('active', 'cancelled', 'trial')))
    ] FROM accounts
    UNION ALL
    SELECT 'stg_raw_subscriptions', [
        ('not_null', 'subscription_id', count(*) - count(subscription_id)),
        ('not_null', 'plan_interval', count(*) - count(plan_interval)),
        ('not_null', 'start_date', count(*) - count(start_date)),
        ('unique', 'subscription_id',
         (SELECT count(id) FROM (SELECT subscription_id AS id FROM subscriptions GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_values', 'plan_name',
         count(DISTINCT plan_name) FILTER (plan_name NOT IN ('starter', 'pro', 'enterprise'))),
        ('accepted_values', 'plan_interval',
         count(DISTINCT plan_interval) FILTER (plan_interval NOT IN ('monthly', 'annual'))),
        ('accepted_range', 'plan_price', count(*) FILTER (plan_price <= 0)),
        ('relationships', 'account_id',
         (SELECT count(account_id) FROM subscriptions ANTI JOIN accounts USING (account_id)))
    ] FROM subscriptions
    UNION ALL
    SELECT 'stg_raw_invoices', [
        ('not_null', 'invoice_id', count(*) - count(invoice_id)),
        ('not_null', 'account_id', count(*) - count(account_id)),
        ('not_null', 'subscription_id', count(*) - count(subscription_id)),
        ('not_null', 'currency', count(*) - count(currency)),
        ('not_null', 'invoice_status', count(*) - count(invoice_status)),
        ('not_null', 'invoice_date', count(*) - count(invoice_date)),
        ('unique', 'invoice_id',
         (SELECT count(invoice_id) FROM (SELECT invoice_id FROM invoices GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_values', 'invoice_status',
         count(DISTINCT invoice_status) FILTER (invoice_status NOT IN ('paid', 'pending', 'failed'))),
        ('accepted_range', 'amount', count(*) FILTER (amount <= 0)),
        ('relationships', 'account_id', (SELECT count(account_id) FROM invoices ANTI JOIN accounts USING (account_id))),
        ('relationships', 'subscription_id',
         (SELECT count(subscription_id) FROM invoices ANTI JOIN subscriptions USING (subscription_id)))
    ] FROM invoices
    UNION ALL
    SELECT 'stg_raw_exchange_rates', [
        ('not_null', 'rate_date', count(*) - count(rate_date)),
        ('not_null', 'currency', count(*) - count(currency)),
        ('unique_combination', NULL,
         (SELECT count(*) FROM (SELECT rate_date, currency FROM rates GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_range', 'rate_to_usd', count(*) FILTER (rate_to_usd <= 0))
    ] FROM rates
)
SELECT model, outcome[1] AS check_name, outcome[2] AS column_name, outcome[3] AS failures, failures = 0 AS passed
FROM (SELECT model, unnest(checks) AS outcome FROM counts)
