WITH lives AS (
    SELECT plan_name, plan_interval, end_date <= DATE '2025-06-15' AS has_ended,
           (least(end_date, DATE '2025-06-15') - start_date)::INT AS duration_days,
           count(*) OVER (PARTITION BY plan_name, plan_interval ORDER BY duration_days DESC) AS at_risk
    FROM subscriptions
    WHERE start_date <= DATE '2025-06-15' AND start_date < coalesce(end_date, DATE 'infinity')
)
SELECT plan_name, plan_interval, duration_days, at_risk, count(*) AS ended_count,
       product(1 - ended_count / at_risk) OVER (PARTITION BY plan_name, plan_interval ORDER BY duration_days)
           AS survival
FROM lives
WHERE has_ended
GROUP BY plan_name, plan_interval, duration_days, at_risk
