SELECT invoice_id, min(paid_at)::DATE - min(invoice_date) AS actual_days
FROM invoices
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND paid_at IS NOT NULL AND invoice_status = 'paid'
GROUP BY invoice_id
HAVING min(invoice_date) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND min(paid_at) >= DATE '2025-01-01'
