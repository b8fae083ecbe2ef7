WITH days AS (
    SELECT unnest(generate_series(DATE '2025-06-15', DATE '2025-09-15', INTERVAL 1 DAY))::DATE AS run_date
),
known_subscriptions AS (
    FROM days JOIN subscription_events ON loaded_at::DATE <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
),
known_invoices AS (
    FROM days JOIN invoice_events ON loaded_at::DATE <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
),
active AS (
    SELECT run_date, account_id, mrr_amount
    FROM (FROM days, subscriptions WHERE is_active) ANTI JOIN known_subscriptions USING (run_date, subscription_id)
    UNION ALL
    SELECT run_date, account_id, mrr_amount FROM known_subscriptions WHERE is_active AND NOT is_deleted
),
troubled AS (
    SELECT DISTINCT run_date, account_id
    FROM (
        SELECT run_date, account_id, invoice_date
        FROM (FROM days, invoices WHERE invoice_status = 'failed') ANTI JOIN known_invoices USING (run_date, invoice_id)
        UNION ALL
        SELECT run_date, account_id, invoice_date FROM known_invoices WHERE invoice_status = 'failed' AND NOT is_deleted
    )
    WHERE invoice_date >= run_date - INTERVAL 3 MONTH
)
SELECT run_date,
       (SELECT count(*) FROM active WHERE active.run_date = days.run_date) AS active_subscription_count,
       (SELECT coalesce(sum(mrr_amount), 0) FROM active WHERE active.run_date = days.run_date) AS current_mrr,
       (SELECT count(*) FROM troubled WHERE troubled.run_date = days.run_date) AS failed_account_count,
       (SELECT coalesce(sum(mrr_amount), 0) FROM active JOIN troubled USING (run_date, account_id)
        WHERE active.run_date = days.run_date) AS mrr_at_risk
FROM days
