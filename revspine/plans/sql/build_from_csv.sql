WITH loaded AS (
    SELECT fields[2] AS account_id, try_cast(fields[6] AS DATE) AS start_date, try_cast(fields[7] AS DATE) AS end_date,
           try_cast(fields[5] AS DECIMAL(19, 6)) AS plan_price,
           CASE lower(fields[4])
               WHEN 'monthly' THEN plan_price
               WHEN 'annual' THEN round(plan_price * 0.083333333333333333, 10)
           END AS mrr_amount
    FROM csv_records
    WHERE table_name = 'raw_subscriptions' AND is_whole AND invalid_column IS NULL
),
calendar(month_start) AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
    FROM loaded
),
per_account AS (
    SELECT month_start, account_id, sum(mrr_amount) AS mrr
    FROM loaded
    JOIN calendar ON start_date <= last_day(month_start) AND last_day(month_start) < coalesce(end_date, DATE 'infinity')
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, coalesce(sum(mrr), 0)::DECIMAL(38, 10) AS total_mrr, count(*) FILTER (mrr > 0) AS paying_accounts,
       (total_mrr - lag(total_mrr, 1, 0) OVER (ORDER BY month_start))::DECIMAL(38, 10) AS net_mrr_change
FROM calendar LEFT JOIN per_account USING (month_start)
GROUP BY month_start
