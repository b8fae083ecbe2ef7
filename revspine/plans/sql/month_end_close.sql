SELECT month_start,
       (SELECT coalesce(sum(mrr_amount), 0) FROM running WHERE running.month_start = months.month_start) AS closing_mrr,
       coalesce(sum(amount_usd), 0)::DECIMAL(35, 12) AS billed_usd,
       (SELECT coalesce(sum(amount_usd), 0)::DECIMAL(35, 12) FROM usd_invoices
        WHERE invoice_status = 'paid' AND date_trunc('month', paid_at) = month_start) AS collected_usd,
       count(invoice_date) FILTER (amount_usd IS NULL) AS unconverted_count,
       count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
           AS unknown_account_count
FROM months
LEFT JOIN usd_invoices ON date_trunc('month', invoice_date) = month_start
WHERE month_start <= DATE '2025-05-01'
GROUP BY month_start
