SELECT plan_name, sum(mrr_amount)::DECIMAL(27, 10) AS mrr, count(*) AS active_subscription_count
FROM subscriptions
WHERE is_active
GROUP BY plan_name
