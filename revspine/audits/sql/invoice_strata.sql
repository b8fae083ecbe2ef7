SELECT date_trunc('month', invoice_date)::DATE AS month_start, invoice_status, list(DISTINCT invoice_id) AS members
FROM invoices
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
