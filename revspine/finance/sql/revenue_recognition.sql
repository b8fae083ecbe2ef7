WITH used AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, amount_usd,
           EXISTS (FROM subscriptions s WHERE s.subscription_id = i.subscription_id AND plan_interval = 'annual')
               AS is_annual
    FROM usd_invoices i
    WHERE invoice_status IN ('paid', 'pending') AND amount_usd IS NOT NULL AND invoice_date <= DATE '2025-06-30'
),
entries(month_start, billed, twelfths) AS (
    SELECT unnest(generate_series(min(month_start), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE, 0, 0 FROM used
    UNION ALL SELECT month_start, amount_usd, 0 FROM used
    UNION ALL SELECT (month_start + to_months(unnest(range(12))::INT * is_annual::INT))::DATE, 0, amount_usd FROM used
),
sums AS (
    SELECT month_start, sum(billed) AS billed_usd, sum(twelfths) AS recognized,
           sum(sum(billed) * 12 - sum(twelfths)) OVER (ORDER BY month_start) AS deferred
    FROM entries
    WHERE month_start <= DATE '2025-06-01'
    GROUP BY month_start
)
-- Whole thousandths decide the rounding to cents, so the division can be done in integers.
SELECT month_start, round(billed_usd, 2)::DECIMAL(20, 2) AS billed_usd,
       round((trunc(recognized * 1000)::HUGEINT // 12)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2) AS recognized_usd,
       round((trunc(deferred * 1000)::HUGEINT // 12)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2) AS deferred_usd
FROM sums
