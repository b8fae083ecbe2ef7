WITH opening AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
    FROM running
    WHERE month_start < DATE '2025-06-01'
),
outcomes AS (
    SELECT *, end_date <= last_day(month_start) AS has_ended,
           EXISTS (FROM running r WHERE r.account_id = o.account_id AND r.month_start = o.month_start) AS stays
    FROM opening o
)
SELECT month_start, plan_name, count(*) AS opening_count, count(*) FILTER (has_ended AND stays) AS replaced_count,
       count(*) FILTER (has_ended AND NOT stays) AS lost_count,
       coalesce(sum(mrr_amount) FILTER (has_ended AND NOT stays), 0) AS lost_mrr,
       lost_count / opening_count AS churn_rate
FROM outcomes
GROUP BY month_start, plan_name
