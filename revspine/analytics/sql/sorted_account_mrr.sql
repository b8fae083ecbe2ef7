SELECT month_start, list_sort(list(total_mrr)) AS totals FROM account_totals WHERE total_mrr > 0 GROUP BY ALL
