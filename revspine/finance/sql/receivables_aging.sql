WITH unpaid AS (
    SELECT account_id, amount_usd, coalesce(amount_usd, 0) AS usd, (DATE '2025-06-15' - invoice_date)::INT AS age
    FROM usd_invoices
    WHERE invoice_status IN ('pending', 'failed') AND invoice_date <= DATE '2025-06-15'
)
SELECT account_id, count(*) AS open_count, count(*) - count(amount_usd) AS unconverted_count,
       max(age) AS oldest_age_days,
       sum(if(age <= 30, usd, 0))::DECIMAL(35, 12) AS usd_0_30,
       sum(if(age BETWEEN 31 AND 60, usd, 0))::DECIMAL(35, 12) AS usd_31_60,
       sum(if(age BETWEEN 61 AND 90, usd, 0))::DECIMAL(35, 12) AS usd_61_90,
       sum(if(age > 90, usd, 0))::DECIMAL(35, 12) AS usd_over_90,
       sum(usd)::DECIMAL(35, 12) AS total_usd
FROM unpaid
GROUP BY account_id
