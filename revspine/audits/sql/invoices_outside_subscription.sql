SELECT invoice_id, account_id, subscription_id, invoice_date,
       if(EXISTS (FROM subscriptions s WHERE s.subscription_id = i.subscription_id AND s.account_id = i.account_id),
          'outside_period', 'wrong_account') AS problem
FROM invoices i SEMI JOIN subscriptions USING (subscription_id)
WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL AND NOT EXISTS (
    FROM subscriptions s
    WHERE s.subscription_id = i.subscription_id AND s.account_id = i.account_id
        AND start_date <= invoice_date AND invoice_date < coalesce(end_date, DATE 'infinity')
)
