SELECT invoice_id, bool_or(invoice_status = 'failed') AS failed
FROM invoices
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_status IN ('paid', 'failed')
GROUP BY invoice_id
HAVING min(invoice_date) >= DATE '2025-01-01'
