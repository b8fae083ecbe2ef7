SELECT invoice_id, account_id, currency, invoice_date, amount FROM usd_invoices WHERE is_missing_fx_rate
