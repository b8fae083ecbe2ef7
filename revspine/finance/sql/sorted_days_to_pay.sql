SELECT date_trunc('month', invoice_date)::DATE AS month_start, currency,
       list_sort(list(paid_at::DATE - invoice_date)) AS delays
FROM invoices
WHERE invoice_status = 'paid' AND invoice_date IS NOT NULL AND paid_at IS NOT NULL
GROUP BY ALL
