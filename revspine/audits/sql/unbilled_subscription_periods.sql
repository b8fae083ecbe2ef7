WITH due AS (
    SELECT *, (start_date + to_months(unnest(generate_series(
                  0, date_diff('month', start_date, DATE '2025-05-31'), if(plan_interval = 'annual', 12, 1)
              ))::INT))::DATE AS due_date
    FROM subscriptions
    WHERE subscription_id IS NOT NULL AND plan_price > 0 AND plan_interval IN ('monthly', 'annual')
)
SELECT d.subscription_id, due_date, max(plan_price) AS unbilled_usd
FROM due d
ANTI JOIN invoices i ON i.subscription_id = d.subscription_id AND last_day(invoice_date) = last_day(due_date)
WHERE due_date < coalesce(end_date, DATE 'infinity')
GROUP BY ALL
