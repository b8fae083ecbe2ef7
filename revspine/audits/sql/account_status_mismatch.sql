SELECT account_id, account_status, count(is_active) AS active_subscription_count,
       coalesce(sum(mrr_amount), 0)::DECIMAL(27, 10) AS current_mrr
FROM (SELECT DISTINCT account_id, account_status FROM accounts WHERE account_id IS NOT NULL)
LEFT JOIN (FROM subscriptions WHERE is_active) USING (account_id)
GROUP BY account_id, account_status
HAVING if(active_subscription_count = 0, account_status = 'active', account_status IN ('cancelled', 'trial'))
