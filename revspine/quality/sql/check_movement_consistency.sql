SELECT account_id, month_start, current_mrr, previous_mrr, mrr_movement_category
FROM movements
WHERE current_mrr < 0 OR previous_mrr < 0
