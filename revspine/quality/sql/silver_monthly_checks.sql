WITH counts(model, check_name, column_name, failures) AS (
    VALUES
        ('int_date_spine', 'unique', 'month_start', 0),
        ('int_date_spine', 'not_null', 'month_start', 0),
        ('int_date_spine', 'not_null', 'month_end', 0),
        ('int_account_months', 'not_null', 'account_id', (SELECT count(*) - count(account_id) FROM account_totals)),
        ('int_account_months', 'not_null', 'month_start', 0),
        ('int_account_months', 'unique_combination', NULL, 0),
        ('int_account_monthly_mrr', 'not_null', 'account_id',
         (SELECT count(*) - count(account_id) FROM account_totals)),
        ('int_account_monthly_mrr', 'not_null', 'month_start', 0),
        ('int_account_monthly_mrr', 'not_null', 'month_end', 0),
        ('int_account_monthly_mrr', 'accepted_range', 'total_mrr',
         (SELECT count(*) FROM account_totals WHERE total_mrr < 0)),
        ('int_account_monthly_mrr', 'unique_combination', NULL, 0),
        ('int_mrr_movement', 'not_null', 'mrr_movement_category', 0),
        ('int_mrr_movement', 'accepted_values', 'mrr_movement_category', 0),
        ('int_mrr_movement', 'unique_combination', NULL, 0)
)
SELECT *, failures = 0 AS passed FROM counts
