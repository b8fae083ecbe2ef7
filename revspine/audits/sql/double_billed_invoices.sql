SELECT subscription_id, invoice_date, currency, amount, count(DISTINCT invoice_id) AS invoice_count,
       min(invoice_id) AS first_invoice_id, count(DISTINCT invoice_id) FILTER (invoice_status = 'paid') AS paid_count,
       (amount * greatest(paid_count - 1, 0))::DECIMAL(22, 6) AS refund_due
FROM invoices
WHERE subscription_id IS NOT NULL AND invoice_date IS NOT NULL AND currency IS NOT NULL AND amount > 0
GROUP BY subscription_id, invoice_date, currency, amount
HAVING invoice_count >= 2
