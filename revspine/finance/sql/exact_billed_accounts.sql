SELECT ['month_currency', 'month', 'currency', 'total'][1 + grouping(month_start, currency)] AS level,
       month_start, currency, count(*) AS invoice_count, count(DISTINCT account_id) AS account_count
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM invoices)
WHERE account_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (month_start, currency)
