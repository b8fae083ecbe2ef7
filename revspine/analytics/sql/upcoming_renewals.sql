WITH renewing AS (
    SELECT *, list_min([
        anniversary
        FOR anniversary IN [(start_date + to_years((y - year(start_date))::INT))::DATE FOR y IN [2025, 2026]]
        IF anniversary > DATE '2025-06-15'
    ]) AS renewal_date
    FROM subscriptions
    WHERE is_active AND plan_interval = 'annual' AND start_date <= DATE '2025-06-15'
)
SELECT subscription_id, account_id, plan_name, plan_price, renewal_date,
       (renewal_date - DATE '2025-06-15')::INT AS days_left,
       (SELECT count(DISTINCT invoice_id) FROM invoices i
        WHERE i.account_id = r.account_id AND invoice_status = 'failed' AND invoice_date >= DATE '2025-03-15')
           AS failed_invoice_count
FROM renewing r
WHERE days_left <= 90
