-- Per account, month by month: its highest running tier, if any, and its MRR.
WITH month_ends AS (
    SELECT account_id, month_start, total_mrr,
           arg_max(plan_name, list_position(['starter', 'pro', 'enterprise'], plan_name)) AS tier
    FROM account_totals LEFT JOIN running USING (account_id, month_start)
    WHERE month_start < DATE '2025-06-01'
    GROUP BY ALL
)
SELECT account_id, list(tier ORDER BY month_start) AS tiers, list(total_mrr::DOUBLE ORDER BY month_start) AS mrr
FROM month_ends
GROUP BY account_id
