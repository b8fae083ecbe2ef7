WITH paying AS (
    SELECT *, count_if(total_mrr <= 0) OVER (PARTITION BY account_id ORDER BY month_start) AS silent_months
    FROM account_totals
    QUALIFY total_mrr > 0
)
SELECT account_id, (row_number() OVER spells)::INT AS spell_no, min(month_start) AS first_month,
       max(month_start) AS last_month, count(*)::INT AS month_count, arg_min(total_mrr, month_start) AS first_mrr,
       arg_max(total_mrr, month_start) AS last_mrr, max(total_mrr) AS peak_mrr,
       (silent_months - lag(silent_months) OVER spells)::INT AS pause_months,
       last_month = DATE '2025-06-01' AS is_open
FROM paying
GROUP BY account_id, silent_months
WINDOW spells AS (PARTITION BY account_id ORDER BY silent_months)
