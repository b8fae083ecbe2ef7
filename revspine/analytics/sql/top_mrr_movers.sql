SELECT month_start, if(mrr_change > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY month_start, mrr_change > 0 ORDER BY abs(mrr_change) DESC, account_id))::INT
           AS rank,
       account_id, mrr_change, current_mrr
FROM movements
WHERE mrr_change <> 0
QUALIFY rank <= 10
