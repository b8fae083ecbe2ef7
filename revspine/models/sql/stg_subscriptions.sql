SELECT * EXCLUDE (mrr_amount, is_active) FROM subscriptions
