WITH merged AS (
    FROM invoices ANTI JOIN invoice_events USING (invoice_id)
    UNION ALL BY NAME
    FROM invoice_events
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
)
SELECT invoice_id, account_id, subscription_id, amount, i.currency,
       if(i.currency = 'USD', amount, amount::DECIMAL(19, 6) * rate_to_usd)::DECIMAL(25, 12) AS amount_usd,
       invoice_status, invoice_date, paid_at, invoice_status = 'failed' AS is_failed
FROM merged i
LEFT JOIN (FROM rates WHERE currency <> 'USD') r ON r.currency = i.currency AND rate_date = invoice_date
