WITH sums AS (
    SELECT month_start, coalesce(sum(current_mrr) FILTER (previous_mrr > 0), 0) AS retained, sum(previous_mrr) AS base,
           (retained * 10000000000)::HUGEINT AS retained_units, nullif((base * 10000000000)::HUGEINT, 0) AS base_units
    FROM movements
    GROUP BY month_start
)
SELECT month_start, retained AS retained_mrr_this_month, base AS total_mrr_last_month,
       round((retained_units * 100000 // base_units)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2)
           AS mrr_retention_rate_pct
FROM sums
