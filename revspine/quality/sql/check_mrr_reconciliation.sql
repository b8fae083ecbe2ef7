WITH outlasting AS (FROM subscriptions WHERE coalesce(end_date, DATE 'infinity') > DATE '2025-06-30'),
variants(variant, mrr) AS (
    SELECT 'declared', sum(mrr_amount) FROM outlasting
    UNION ALL SELECT 'started', sum(mrr_amount) FROM outlasting WHERE start_date <= DATE '2025-06-30'
)
SELECT variant, fact_mrr, coalesce(mrr, 0) AS subscription_mrr, subscription_mrr - fact_mrr AS difference,
       abs(difference) * 1000 <= abs(fact_mrr) AS passed
FROM (
    SELECT *, (SELECT coalesce(sum(current_mrr), 0) FROM movements WHERE month_start = DATE '2025-06-01') AS fact_mrr
    FROM variants
)
