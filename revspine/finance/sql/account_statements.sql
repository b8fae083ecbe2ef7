WITH billed AS (
    SELECT account_id, currency, invoice_id, amount, invoice_date, bool_or(invoice_status = 'paid') AS is_paid,
           min(paid_at::DATE) FILTER (invoice_status = 'paid') AS paid_on
    FROM invoices
    WHERE invoice_status IN ('paid', 'pending', 'failed')
        AND COLUMNS(['account_id', 'currency', 'invoice_id', 'amount', 'invoice_date']) IS NOT NULL
    GROUP BY ALL
),
entries AS (
    SELECT account_id, currency, invoice_date AS entry_date, 'charge' AS entry_type, invoice_id, amount FROM billed
    UNION ALL
    SELECT account_id, currency, coalesce(paid_on, invoice_date), 'payment', invoice_id, -amount
    FROM billed WHERE is_paid
)
SELECT account_id, currency, row_number() OVER ledger AS entry_no, entry_date, entry_type, invoice_id, amount,
       (sum(amount) OVER ledger)::DECIMAL(22, 6) AS balance
FROM entries
WHERE entry_date <= DATE '2025-06-15'
WINDOW ledger AS (
    PARTITION BY account_id, currency ORDER BY entry_date, entry_type, invoice_id, amount ROWS UNBOUNDED PRECEDING
)
