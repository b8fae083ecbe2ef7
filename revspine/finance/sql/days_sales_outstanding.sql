WITH used AS (
    FROM usd_invoices
    WHERE invoice_status IN ('paid', 'pending', 'failed') AND amount_usd IS NOT NULL
        AND invoice_date <= DATE '2025-05-31'
),
month_ends AS (
    SELECT *, invoice_status <> 'paid' OR last_day(month_start) < paid_at::DATE AS is_open
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', invoice_date), DATE '2025-05-01', INTERVAL 1 MONTH))::DATE
                      AS month_start
        FROM used
    )
)
SELECT month_start, sum(if(invoice_date >= month_start, amount_usd, 0))::DECIMAL(35, 12) AS billed_usd,
       count(*) FILTER (is_open) AS open_count, sum(if(is_open, amount_usd, 0))::DECIMAL(35, 12) AS open_usd,
       if(billed_usd > 0, open_usd / billed_usd * day(last_day(month_start)), NULL) AS dso_days
FROM month_ends
GROUP BY month_start
