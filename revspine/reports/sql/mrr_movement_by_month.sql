SELECT month_start, coalesce(m.mrr_movement_category, 'net_mrr_change') AS mrr_movement_category,
       sum(mrr_change) AS mrr_amount
FROM movements m
WHERE m.mrr_movement_category NOT IN ('retained', 'no_activity')
GROUP BY month_start, ROLLUP (m.mrr_movement_category)
