SELECT month_start, sum(previous_mrr) AS opening_mrr,
       sum(if(mrr_movement_category = 'new', mrr_change, 0)) AS new_mrr,
       sum(if(mrr_movement_category = 'reactivated', mrr_change, 0)) AS reactivated_mrr,
       sum(if(mrr_movement_category = 'expansion', mrr_change, 0)) AS expansion_mrr,
       sum(if(mrr_movement_category = 'contraction', mrr_change, 0)) AS contraction_mrr,
       sum(if(mrr_movement_category = 'churned', mrr_change, 0)) AS churned_mrr,
       sum(if(mrr_movement_category IN ('retained', 'no_activity'), mrr_change, 0)) AS other_mrr,
       sum(current_mrr) AS closing_mrr,
       (new_mrr + reactivated_mrr + expansion_mrr) / nullif(abs(contraction_mrr + churned_mrr), 0) AS quick_ratio
FROM movements
GROUP BY month_start
