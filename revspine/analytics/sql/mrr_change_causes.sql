WITH holdings AS (
    SELECT account_id, month_start, count(*) AS records,
           list_sort(list(plan_name) FILTER (plan_name IN ('starter', 'pro', 'enterprise'))) AS tiers,
           count(*) FILTER (plan_interval = 'annual') AS annual
    FROM running
    GROUP BY account_id, month_start
)
SELECT m.month_start, mrr_movement_category,
       CASE
           WHEN held.records <> earlier.records THEN 'subscription_count'
           WHEN held.tiers IS DISTINCT FROM earlier.tiers THEN 'tier'
           WHEN held.annual <> earlier.annual THEN 'billing_interval'
           ELSE 'price'
       END AS cause,
       count(*) AS account_count, sum(mrr_change) AS mrr_change
FROM movements m
JOIN holdings held ON held.account_id = m.account_id AND held.month_start = m.month_start
JOIN holdings earlier ON earlier.account_id = m.account_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
WHERE mrr_movement_category IN ('expansion', 'contraction')
GROUP BY ALL
