WITH billing_dates AS (
    SELECT subscription_id, invoice_date, bool_or(invoice_status = 'paid') AS is_paid,
           count_if(is_paid) OVER timeline AS paid_so_far, lead(invoice_date) OVER timeline AS next_date
    FROM invoices
    WHERE subscription_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_status IN ('paid', 'failed')
    GROUP BY subscription_id, invoice_date
    WINDOW timeline AS (PARTITION BY subscription_id ORDER BY invoice_date)
)
SELECT subscription_id, min(invoice_date) AS first_failed_date, max(invoice_date) AS last_failed_date,
       count(*) AS failed_count, arg_max_null(next_date, invoice_date) AS recovered_date
FROM billing_dates
WHERE NOT is_paid
GROUP BY subscription_id, paid_so_far
HAVING failed_count >= 2
