SELECT account_id, month_start, month_end FROM account_totals
