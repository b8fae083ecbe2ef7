SELECT invoice_id, account_id, subscription_id, amount, amount_usd, currency, invoice_status, invoice_date, paid_at,
       is_missing_fx_rate
FROM usd_invoices
