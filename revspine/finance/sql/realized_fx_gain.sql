WITH payments AS (
    SELECT i.currency, paid_at, booked.rate_to_usd IS NOT NULL AND received.rate_to_usd IS NOT NULL AS is_rated,
           amount::DECIMAL(19, 6) * booked.rate_to_usd AS booked_value,
           amount::DECIMAL(19, 6) * received.rate_to_usd AS received_value
    FROM invoices i
    LEFT JOIN usable_rates booked ON booked.currency = i.currency AND booked.rate_date = invoice_date
    LEFT JOIN usable_rates received ON received.currency = i.currency AND received.rate_date = paid_at::DATE
    WHERE invoice_status = 'paid' AND amount IS NOT NULL AND paid_at IS NOT NULL AND i.currency <> 'USD'
)
SELECT date_trunc('month', paid_at)::DATE AS paid_month, currency, count(*) AS invoice_count,
       count(*) FILTER (NOT is_rated) AS unrated_count,
       sum(if(is_rated, booked_value, 0))::DECIMAL(35, 12) AS booked_usd,
       sum(if(is_rated, received_value, 0))::DECIMAL(35, 12) AS received_usd,
       (received_usd - booked_usd)::DECIMAL(35, 12) AS fx_gain_usd
FROM payments
GROUP BY paid_month, currency
