SELECT if(grouping(s.plan_name) = 1, 'TOTAL', s.plan_name) AS plan_name, sum(mrr_amount)::DECIMAL(27, 10) AS mrr,
       count(*) AS active_subscription_count
FROM subscriptions s
WHERE is_active
GROUP BY ROLLUP (s.plan_name)
