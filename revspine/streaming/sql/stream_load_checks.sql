SELECT loaded_at::DATE AS load_date, count(*) AS delivered_count, count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (loaded_at > changed_at + INTERVAL 24 HOUR) AS late_count,
       count(DISTINCT change_id) FILTER (is_deleted) AS deleted_count,
       count(DISTINCT change_id) FILTER (NOT is_deleted AND (
           account_id IS NULL OR subscription_id IS NULL OR currency IS NULL OR status IS NULL OR invoice_date IS NULL
       )) AS missing_value_count,
       count(DISTINCT change_id) FILTER (NOT is_deleted AND lower(status) NOT IN ('paid', 'pending', 'failed'))
           AS bad_status_count,
       count(DISTINCT change_id) FILTER (NOT is_deleted AND amount <= 0) AS bad_amount_count
FROM invoice_changes
GROUP BY load_date
