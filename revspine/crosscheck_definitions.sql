-- Relations that the plain statements in the packages' sql folders build on.
WITH
accounts AS (
    SELECT account_id, account_name, upper(country) AS country_code,
           created_at AS account_created_at, lower(status) AS account_status
    FROM raw_accounts
),
-- DuckDB divides decimals in floating point, so a twelfth is taken by multiplying.
subscriptions AS (
    SELECT subscription_id, account_id, lower(plan_name) AS plan_name, lower(plan_interval) AS plan_interval,
           plan_price,
           CASE lower(plan_interval)
               WHEN 'monthly' THEN plan_price
               WHEN 'annual' THEN round(plan_price::DECIMAL(19, 6) * 0.083333333333333333, 10)
           END::DECIMAL(17, 10) AS mrr_amount,
           start_date, end_date, cancelled_at, end_date IS NULL AND cancelled_at IS NULL AS is_active
    FROM raw_subscriptions
),
invoices AS (
    SELECT invoice_id, account_id, subscription_id, amount, upper(currency) AS currency,
           lower(status) AS invoice_status, invoice_date, paid_at
    FROM raw_invoices
),
rates AS (
    SELECT rate_date, upper(currency) AS currency, rate_to_usd FROM raw_exchange_rates
),
usable_rates AS (
    SELECT currency, rate_date, max(rate_to_usd) AS rate_to_usd
    FROM rates
    WHERE rate_to_usd > 0 AND rate_date IS NOT NULL AND currency <> 'USD'
    GROUP BY ALL
),
usd_invoices AS (
    SELECT i.*,
           if(i.currency = 'USD', amount, amount::DECIMAL(19, 6) * rate_to_usd)::DECIMAL(25, 12) AS amount_usd,
           i.currency <> 'USD' AND rate_to_usd IS NULL AS is_missing_fx_rate
    FROM invoices i
    LEFT JOIN (FROM rates WHERE currency <> 'USD') r ON r.currency = i.currency AND rate_date = invoice_date
),
months AS (
    SELECT month_start::DATE AS month_start, last_day(month_start) AS month_end
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(start_date)), DATE '2025-06-01', INTERVAL 1 MONTH))
        FROM raw_subscriptions
    ) AS calendar(month_start)
),
-- Every subscription row of an account, once for each month on whose last day it runs.
running AS (
    SELECT month_start, s.*
    FROM subscriptions s
    JOIN months ON start_date <= month_end AND month_end < coalesce(end_date, DATE 'infinity')
    WHERE account_id IS NOT NULL
),
account_totals AS (
    SELECT account_id, month_start, month_end, coalesce(sum(mrr_amount), 0)::DECIMAL(27, 10) AS total_mrr,
           count(DISTINCT subscription_id) AS active_subscription_count
    FROM (SELECT account_id, unnest((SELECT list(months) FROM months), recursive := true)
          FROM subscriptions GROUP BY account_id)
    LEFT JOIN running USING (account_id, month_start)
    GROUP BY ALL
),
movements AS (
    SELECT account_id, month_start, month_end, c AS current_mrr, p AS previous_mrr,
           (c - p)::DECIMAL(28, 10) AS mrr_change,
           CASE
               WHEN c > 0 AND p = 0 THEN if(paying_months > 1, 'reactivated', 'new')
               WHEN c = 0 AND p > 0 THEN 'churned'
               WHEN c > 0 AND p > 0 THEN ['contraction', 'retained', 'expansion'][2 + sign(c - p)]
               ELSE 'no_activity'
           END AS mrr_movement_category
    FROM (
        SELECT *, total_mrr AS c, lag(total_mrr, 1, 0) OVER history AS p,
               count_if(total_mrr > 0) OVER history AS paying_months
        FROM account_totals
        WINDOW history AS (PARTITION BY account_id ORDER BY month_start)
    )
),
subscription_events AS (
    SELECT DISTINCT * REPLACE (lower(plan_name) AS plan_name, lower(plan_interval) AS plan_interval),
           CASE lower(plan_interval)
               WHEN 'monthly' THEN plan_price
               WHEN 'annual' THEN round(plan_price::DECIMAL(19, 6) * 0.083333333333333333, 10)
           END::DECIMAL(17, 10) AS mrr_amount,
           end_date IS NULL AND cancelled_at IS NULL AS is_active
    FROM subscription_changes
),
merged_subscriptions AS (
    FROM subscriptions ANTI JOIN subscription_events USING (subscription_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, loaded_at, is_deleted)
    FROM subscription_events
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted
),
invoice_events AS (
    SELECT DISTINCT * EXCLUDE (status) REPLACE (upper(currency) AS currency), lower(status) AS invoice_status
    FROM invoice_changes
),
csv_layouts(table_name, names, kinds) AS (
    VALUES
        ('raw_accounts', ['account_id', 'account_name', 'country', 'created_at', 'status'],
         ['text', 'text', 'text', 'timestamp', 'text']),
        ('raw_subscriptions',
         ['subscription_id', 'account_id', 'plan_name', 'plan_interval', 'plan_price', 'start_date', 'end_date',
          'cancelled_at'],
         ['text', 'text', 'text', 'text', 'decimal', 'date', 'date', 'timestamp']),
        ('raw_invoices',
         ['invoice_id', 'account_id', 'subscription_id', 'amount', 'currency', 'status', 'invoice_date', 'paid_at'],
         ['text', 'text', 'text', 'decimal', 'text', 'text', 'date', 'timestamp'])
),
-- Every CSV line that is not skipped, with its unquoted fields and the first column that is invalid.
csv_records AS (
    SELECT *,
           names[list_position([
               field IS NULL OR coalesce(CASE kinds[place]
                   WHEN 'text' THEN true
                   WHEN 'decimal' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
                       AND try_cast(field AS DECIMAL(12, 6)) IS NOT NULL
                   WHEN 'date' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
                       AND try_cast(field AS DATE)::VARCHAR = field
                   ELSE regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                       AND try_cast(field AS TIMESTAMP)::VARCHAR = field
               END, false)
               FOR field, place IN fields
           ], false)] AS invalid_column
    FROM (
        SELECT *,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields,
               regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
                   AND len(fields) IS NOT DISTINCT FROM len(names) AS is_whole
        FROM csv_lines LEFT JOIN csv_layouts USING (table_name)
        WHERE line_no <> 1 AND line <> ''
    )
)
