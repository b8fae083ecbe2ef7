WITH compared AS (
    SELECT month_start, greatest(total_mrr, 0) AS mrr,
           lag(total_mrr, 12) OVER (PARTITION BY account_id ORDER BY month_start) AS earlier_mrr
    FROM account_totals
)
SELECT month_start, count(*) AS base_accounts, sum(earlier_mrr) AS base_mrr, sum(mrr) AS net_retained_mrr,
       sum(least(mrr, earlier_mrr)) AS gross_retained_mrr, net_retained_mrr / base_mrr AS net_retention,
       gross_retained_mrr / base_mrr AS gross_retention
FROM compared
WHERE earlier_mrr > 0
GROUP BY month_start
