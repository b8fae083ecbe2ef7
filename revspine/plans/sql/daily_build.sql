WITH sizes(relations, row_count) AS (
    SELECT ['stg_raw_accounts', 'int_account', 'dim_account'], count(*) FROM accounts
    UNION ALL
    SELECT ['stg_raw_subscriptions', 'int_subscription_priced', 'fct_subscription'], count(*) FROM subscriptions
    UNION ALL SELECT ['stg_raw_invoices'], count(*) FROM invoices
    UNION ALL SELECT ['stg_raw_exchange_rates'], count(*) FROM rates
    UNION ALL SELECT ['int_invoice_usd', 'fct_invoice'], count(*) FROM usd_invoices
    UNION ALL SELECT ['int_date_spine'], count(*) FROM months
    UNION ALL
    SELECT ['int_account_months', 'int_account_monthly_mrr', 'int_mrr_movement', 'fct_account_monthly_mrr'], count(*)
    FROM account_totals
),
layers(prefix, layer, schema_name, materialized) AS (
    VALUES ('stg', 'bronze', 'staging', 'view'), ('int', 'silver', 'intermediate', 'view'),
           ('dim', 'gold', 'marts', 'table'), ('fct', 'gold', 'marts', 'table')
)
SELECT relation, layer, schema_name, materialized, row_count
FROM (SELECT unnest(relations) AS relation, row_count FROM sizes)
JOIN layers ON prefix = split_part(relation, '_', 1)
