WITH exposed AS (
    SELECT *, EXISTS (
        FROM invoices i
        WHERE i.account_id = m.account_id AND invoice_status = 'failed'
            AND invoice_date >= month_start - INTERVAL 3 MONTH AND invoice_date < month_start
    ) AS had_failed_invoice
    FROM movements m
    WHERE previous_mrr > 0
)
SELECT month_start, had_failed_invoice, count(*) AS account_count, count(*) FILTER (current_mrr = 0) AS churned_count,
       sum(if(current_mrr = 0, previous_mrr, 0)) AS churned_mrr, churned_count / account_count AS churn_rate
FROM exposed
GROUP BY month_start, had_failed_invoice
