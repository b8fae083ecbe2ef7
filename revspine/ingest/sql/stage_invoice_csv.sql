SELECT line_id, fields[1] AS invoice_id, fields[2] AS account_id, fields[3] AS subscription_id,
       try_cast(fields[4] AS DECIMAL(12, 6)) AS amount, upper(fields[5]) AS currency,
       lower(fields[6]) AS invoice_status, try_cast(fields[7] AS DATE) AS invoice_date,
       try_cast(fields[8] AS TIMESTAMP) AS paid_at
FROM csv_records
WHERE table_name = 'raw_invoices' AND is_whole AND invalid_column IS NULL
