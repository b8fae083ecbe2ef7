SELECT subscription_id, account_id, plan_price, copies,
       CASE
           WHEN subscription_id IS NULL THEN 'missing_id'
           WHEN count(*) OVER (PARTITION BY subscription_id) > 1 THEN 'conflicting_id'
           WHEN NOT EXISTS (FROM accounts a WHERE a.account_id = s.account_id) THEN 'bad_account'
           WHEN lower(plan_name) NOT IN ('starter', 'pro', 'enterprise') THEN 'bad_plan'
           WHEN plan_interval IS NULL OR lower(plan_interval) NOT IN ('monthly', 'annual') THEN 'bad_interval'
           WHEN plan_price IS NULL OR plan_price <= 0 THEN 'bad_price'
           WHEN start_date IS NULL THEN 'missing_start'
           ELSE 'accepted'
       END AS verdict
FROM (SELECT *, count(*) AS copies FROM raw_subscriptions GROUP BY ALL) s
