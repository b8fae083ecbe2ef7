WITH paid AS (
    SELECT account_id, date_trunc('month', paid_at) AS paid_month
    FROM invoices
    WHERE invoice_status = 'paid' AND account_id IS NOT NULL AND paid_at < DATE '2025-07-01'
),
windows AS (
    SELECT month_start, unnest([1, 3, 12]) AS window_months
    FROM (SELECT unnest(range(min(paid_month), DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month_start FROM paid)
)
SELECT month_start, window_months, count(account_id) AS payment_count, count(DISTINCT account_id) AS account_count
FROM windows LEFT JOIN paid ON paid_month <= month_start AND paid_month > month_start - to_months(window_months)
GROUP BY ALL
