SELECT account_id, country_code, coalesce(subscription_rows, 0) AS subscription_count, first_start_date,
       coalesce(mrr, 0)::DECIMAL(27, 10) AS current_mrr, coalesce(invoice_rows, 0) AS invoice_count,
       coalesce(failed_rows, 0) AS failed_count, coalesce(usd, 0)::DECIMAL(35, 12) AS paid_usd, last_invoice_date
FROM (SELECT account_id, min(country_code) AS country_code FROM accounts WHERE account_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT account_id, count(*) AS subscription_rows, min(start_date) AS first_start_date,
           sum(mrr_amount) FILTER (is_active) AS mrr
    FROM subscriptions
    GROUP BY account_id
) USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS invoice_rows, count(*) FILTER (invoice_status = 'failed') AS failed_rows,
           sum(amount_usd) FILTER (invoice_status = 'paid') AS usd, max(invoice_date) AS last_invoice_date
    FROM usd_invoices
    GROUP BY account_id
) USING (account_id)
