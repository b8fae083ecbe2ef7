SELECT invoice_id, account_id, amount, copies,
       CASE
           WHEN invoice_id IS NULL OR account_id IS NULL OR subscription_id IS NULL OR currency IS NULL
               OR status IS NULL OR invoice_date IS NULL THEN 'missing_value'
           WHEN count(*) OVER (PARTITION BY invoice_id) > 1 THEN 'conflicting_id'
           WHEN NOT EXISTS (FROM accounts a WHERE a.account_id = i.account_id) THEN 'unknown_account'
           WHEN NOT EXISTS (FROM subscriptions s WHERE s.subscription_id = i.subscription_id)
               THEN 'unknown_subscription'
           WHEN lower(status) NOT IN ('paid', 'pending', 'failed') THEN 'bad_status'
           WHEN amount <= 0 THEN 'bad_amount'
           WHEN upper(currency) <> 'USD' AND NOT EXISTS (
               FROM usable_rates r WHERE r.currency = upper(i.currency) AND rate_date = invoice_date
           ) THEN 'no_rate'
       END AS reason
FROM (SELECT *, count(*) AS copies FROM raw_invoices GROUP BY ALL) i
QUALIFY reason IS NOT NULL
