SELECT date_trunc('month', invoice_date)::DATE AS month_start, currency, invoice_status, count(*) AS invoice_count,
       count(*) - count(i.amount_usd) AS unconverted_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(i.amount), 0)::DECIMAL(22, 6) AS amount,
       coalesce(sum(i.amount_usd), 0)::DECIMAL(35, 12) AS amount_usd
FROM usd_invoices i
GROUP BY ALL
