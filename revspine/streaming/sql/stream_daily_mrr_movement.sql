WITH valued AS (
    SELECT *, if(is_active AND NOT is_deleted, coalesce(mrr_amount, 0), 0) AS worth FROM subscription_events
),
deltas AS (
    SELECT changed_at::DATE AS day,
           worth - coalesce(lag(worth) OVER (PARTITION BY subscription_id ORDER BY changed_at, change_id), opening, 0)
               AS delta
    FROM valued
    LEFT JOIN (SELECT subscription_id, sum(mrr_amount) AS opening FROM subscriptions WHERE is_active GROUP BY ALL)
        USING (subscription_id)
)
SELECT day, count(*) AS change_count, sum(greatest(delta, 0)) AS gained_mrr, sum(least(delta, 0)) AS lost_mrr,
       sum(delta) AS net_mrr
FROM deltas
GROUP BY day
