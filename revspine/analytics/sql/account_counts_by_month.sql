SELECT month_start, count(*) FILTER (current_mrr > 0) AS paying_accounts,
       count(*) FILTER (current_mrr > 0 AND previous_mrr <= 0) AS gained_accounts,
       count(*) FILTER (current_mrr <= 0 AND previous_mrr > 0) AS lost_accounts,
       lost_accounts / nullif(count(*) FILTER (previous_mrr > 0), 0) AS logo_churn_rate,
       avg(current_mrr) FILTER (current_mrr > 0) AS average_mrr
FROM movements
GROUP BY month_start
