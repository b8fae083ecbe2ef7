SELECT month_start, month_end FROM months
