WITH terms AS (
    FROM subscriptions
    WHERE plan_price > 0
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY plan_price DESC, plan_name DESC NULLS LAST) = 1
)
SELECT date_trunc('month', invoice_date)::DATE AS month_start, plan_name, count(*) AS invoice_count,
       count(*) FILTER (amount_usd < plan_price * 0.95) AS discounted_count,
       sum(plan_price)::DECIMAL(35, 12) AS contracted_usd, sum(amount_usd)::DECIMAL(35, 12) AS billed_usd,
       billed_usd / contracted_usd AS realization_rate
FROM usd_invoices JOIN terms USING (subscription_id)
WHERE invoice_date IS NOT NULL AND amount_usd IS NOT NULL
GROUP BY month_start, plan_name
