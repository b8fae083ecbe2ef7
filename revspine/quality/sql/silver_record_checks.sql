WITH counts(model, checks) AS (
    SELECT 'int_account', [
        ('not_null', 'account_id', count(*) - count(account_id)),
        ('unique', 'account_id',
         (SELECT count(account_id) FROM (SELECT account_id FROM accounts GROUP BY ALL HAVING count(*) > 1)))
    ] FROM accounts
    UNION ALL
    SELECT 'int_subscription_priced', [
        ('not_null', 'subscription_id', count(*) - count(subscription_id)),
        ('not_null', 'account_id', count(*) - count(account_id)),
        ('not_null', 'mrr_amount', count(*) - count(mrr_amount)),
        ('not_null', 'is_active', count(*) - count(is_active)),
        ('unique', 'subscription_id',
         (SELECT count(id) FROM (SELECT subscription_id AS id FROM subscriptions GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_range', 'mrr_amount', count(*) FILTER (mrr_amount <= 0)),
        ('relationships', 'account_id',
         (SELECT count(account_id) FROM subscriptions ANTI JOIN accounts USING (account_id)))
    ] FROM subscriptions
    UNION ALL
    SELECT 'int_invoice_usd', [
        ('not_null', 'invoice_id', count(*) - count(invoice_id)),
        ('unique', 'invoice_id',
         (SELECT count(invoice_id) FROM (SELECT invoice_id FROM usd_invoices GROUP BY ALL HAVING count(*) > 1))),
        ('accepted_values', 'is_missing_fx_rate', least(count(*) FILTER (is_missing_fx_rate), 1)),
        ('accepted_range', 'amount_usd', count(*) FILTER (amount_usd <= 0)),
        ('relationships', 'account_id',
         (SELECT count(account_id) FROM usd_invoices ANTI JOIN accounts USING (account_id))),
        ('relationships', 'subscription_id',
         (SELECT count(subscription_id) FROM usd_invoices ANTI JOIN subscriptions USING (subscription_id)))
    ] FROM usd_invoices
)
SELECT model, outcome[1] AS check_name, outcome[2] AS column_name, outcome[3] AS failures, failures = 0 AS passed
FROM (SELECT model, unnest(checks) AS outcome FROM counts)
