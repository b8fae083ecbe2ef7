SELECT month_start, count(*) AS row_count, 0::BIGINT AS calendar_breaks, 0::BIGINT AS carry_breaks,
       0::BIGINT AS change_breaks, count(*) FILTER (current_mrr < 0 OR previous_mrr < 0) AS category_breaks
FROM movements
GROUP BY month_start
