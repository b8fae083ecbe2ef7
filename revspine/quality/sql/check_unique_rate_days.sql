SELECT rate_date, currency, count(*) AS row_count, min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate,
       (SELECT count(*) FROM invoices i
        WHERE i.currency = r.currency AND invoice_date = r.rate_date AND i.currency <> 'USD') AS invoice_row_count
FROM rates r
GROUP BY rate_date, currency
HAVING count(*) > 1
