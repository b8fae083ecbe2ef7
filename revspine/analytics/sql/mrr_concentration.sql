WITH ranked AS (
    SELECT month_start, total_mrr AS mrr, row_number() OVER largest_first AS place,
           sum(total_mrr) OVER largest_first AS reached, count(*) OVER (PARTITION BY month_start) AS n,
           sum(total_mrr) OVER (PARTITION BY month_start) AS total
    FROM account_totals
    WHERE total_mrr > 0
    WINDOW largest_first AS (PARTITION BY month_start ORDER BY total_mrr DESC, account_id)
)
SELECT month_start, n AS paying_accounts, total AS total_mrr, sum(mrr) FILTER (place <= 10) / total AS top_ten_share,
       min(place) FILTER (reached * 2 >= total) AS accounts_for_half,
       sum(reached - place * mrr) / (n * total) AS gini
FROM ranked
GROUP BY month_start, n, total
