SELECT median(paid_at::DATE - invoice_date) AS median_days
FROM invoices
WHERE invoice_status = 'paid' AND paid_at < DATE '2025-01-01'
