SELECT * FROM merged_subscriptions
