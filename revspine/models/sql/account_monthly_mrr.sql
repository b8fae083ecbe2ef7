SELECT account_id, month_start, month_end, total_mrr, active_subscription_count FROM account_totals
