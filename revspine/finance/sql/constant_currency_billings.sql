WITH valued AS (
    SELECT invoice_date, i.currency,
           amount::DECIMAL(19, 6) * if(i.currency = 'USD', 1, actual.rate_to_usd) AS actual_value,
           amount::DECIMAL(19, 6) * if(i.currency = 'USD', 1, earlier.rate_to_usd) AS constant_value,
           actual_value IS NOT NULL AND constant_value IS NOT NULL AS is_rated
    FROM invoices i
    ASOF LEFT JOIN usable_rates actual ON actual.currency = i.currency AND invoice_date >= actual.rate_date
    ASOF LEFT JOIN usable_rates earlier
        ON earlier.currency = i.currency AND (invoice_date - INTERVAL 1 YEAR)::DATE >= earlier.rate_date
    WHERE invoice_date IS NOT NULL AND i.currency IS NOT NULL AND amount IS NOT NULL
)
SELECT date_trunc('month', invoice_date)::DATE AS month_start, currency, count(*) AS invoice_count,
       count(*) FILTER (NOT is_rated) AS unrated_count,
       sum(if(is_rated, actual_value, 0))::DECIMAL(35, 12) AS billed_usd,
       sum(if(is_rated, constant_value, 0))::DECIMAL(35, 12) AS constant_usd,
       (billed_usd - constant_usd)::DECIMAL(35, 12) AS fx_effect_usd
FROM valued
GROUP BY month_start, currency
