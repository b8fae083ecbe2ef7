SELECT change_id, changed_at, invoice_id, invoice_date, amount, currency, invoice_status,
       if(currency = 'USD', amount, amount::DECIMAL(19, 6) * rate)::DECIMAL(25, 12) AS amount_usd,
       currency <> 'USD' AND rate IS NULL AS is_missing_fx_rate
FROM invoice_events
LEFT JOIN (SELECT currency, rate_date AS invoice_date, max(rate_to_usd) AS rate FROM rates GROUP BY ALL)
    USING (currency, invoice_date)
WHERE NOT is_deleted
