WITH days AS (
    SELECT currency, unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM invoices
    WHERE currency <> 'USD'
    GROUP BY currency
),
uncovered AS (
    SELECT currency, rate_date AS invoice_date,
           rate_date - (row_number() OVER (PARTITION BY currency ORDER BY rate_date))::INT AS run
    FROM days ANTI JOIN usable_rates USING (currency, rate_date)
)
SELECT currency, min(invoice_date) AS gap_start, max(invoice_date) AS gap_end, count(*)::INT AS gap_days,
       coalesce(sum(invoice_rows), 0)::BIGINT AS invoice_row_count
FROM uncovered
LEFT JOIN (SELECT currency, invoice_date, count(*) AS invoice_rows FROM invoices GROUP BY ALL)
    USING (currency, invoice_date)
GROUP BY currency, run
