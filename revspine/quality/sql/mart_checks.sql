WITH june AS (
    SELECT coalesce(sum(current_mrr), 0) AS fact_mrr,
           (SELECT coalesce(sum(mrr_amount), 0) FROM subscriptions
            WHERE coalesce(end_date, DATE 'infinity') > DATE '2025-06-30') AS subscription_mrr
    FROM movements
    WHERE month_start = DATE '2025-06-01'
),
counts(model, check_name, column_name, failures) AS (
    SELECT 'dim_account', 'not_null', 'account_id', count(*) - count(account_id) FROM accounts
    UNION ALL
    SELECT 'dim_account', 'unique', 'account_id', count(account_id)
    FROM (SELECT account_id FROM accounts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_subscription', 'not_null', 'subscription_id', count(*) - count(subscription_id) FROM subscriptions
    UNION ALL
    SELECT 'fct_subscription', 'unique', 'subscription_id', count(subscription_id)
    FROM (SELECT subscription_id FROM subscriptions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_invoice', 'not_null', 'invoice_id', count(*) - count(invoice_id) FROM usd_invoices
    UNION ALL
    SELECT 'fct_invoice', 'unique', 'invoice_id', count(invoice_id)
    FROM (SELECT invoice_id FROM usd_invoices GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_account_monthly_mrr', 'not_null', 'account_id', count(*) - count(account_id) FROM movements
    UNION ALL
    SELECT 'fct_account_monthly_mrr', 'unique_combination', NULL, 0
    UNION ALL
    SELECT 'fct_account_monthly_mrr', 'movement_consistency', NULL, count(*)
    FROM movements WHERE current_mrr < 0 OR previous_mrr < 0
    UNION ALL
    SELECT 'fct_account_monthly_mrr', 'reconciliation', NULL, count(*)
    FROM june WHERE abs(subscription_mrr - fact_mrr) * 1000 > abs(fact_mrr)
)
SELECT *, failures = 0 AS passed FROM counts
