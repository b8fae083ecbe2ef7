SELECT invoice_id, i.currency, invoice_date, amount, rate_date, rate_to_usd,
       (invoice_date - rate_date)::INT AS rate_age_days,
       if(i.currency = 'USD', amount, amount::DECIMAL(19, 6) * rate_to_usd)::DECIMAL(25, 12) AS amount_usd
FROM invoices i ASOF LEFT JOIN usable_rates r ON r.currency = i.currency AND invoice_date >= rate_date
