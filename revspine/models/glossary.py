"""Column comments. A column name has the same meaning in every relation that uses it."""

COLUMN_COMMENTS = {
    "account_id": "Id of the customer account.",
    "account_name": "Company name, exactly as the customer entered it.",
    "country_code": "Country of the account, as an upper-case ISO code.",
    "account_created_at": "Time of sign-up, without a zone.",
    "account_status": "Standing in the source system (active, cancelled, trial); not derived from MRR.",
    "subscription_id": "Id of one stretch of an account on a plan.",
    "plan_name": "Tier in lower case: starter, pro or enterprise.",
    "plan_interval": "Length of a billing period in lower case: monthly or annual.",
    "plan_price": "USD per billing period, so a whole year for annual plans.",
    "mrr_amount": "USD per month; null if the price or the billing interval is unknown.",
    "start_date": "First day of service.",
    "end_date": "First day without service; null while the subscription is open.",
    "cancelled_at": "Time at which notice was given, if any.",
    "is_active": "Whether there is neither an end date, even a future one, nor a notice.",
    "invoice_id": "Id of the invoice.",
    "amount": "Sum billed, in the currency of the invoice.",
    "currency": "Upper-case ISO currency code.",
    "amount_usd": "Sum billed in USD at the rate of the invoice date; null without such a rate.",
    "invoice_status": "State of collection in lower case: paid, pending or failed.",
    "invoice_date": "Day on which the billed period starts.",
    "paid_at": "Time of payment, if any.",
    "is_failed": "Whether collection failed; null if the status is missing.",
    "is_missing_fx_rate": "Whether a foreign-currency invoice has no rate on its date.",
    "line_id": "Id of the CSV line from which the row was read.",
    "rate_date": "Day for which the rate holds.",
    "rate_to_usd": "USD for one unit of the currency.",
    "month_start": "First day of the calendar month.",
    "month_end": "Last day of the calendar month, on which MRR is measured.",
    "total_mrr": "MRR of all subscriptions of the account that run on the last day of the month.",
    "active_subscription_count": "Distinct subscriptions that run on the last day of the month.",
    "current_mrr": "MRR of the account on the last day of the month.",
    "previous_mrr": "MRR of the account one month earlier; 0 in the first month.",
    "mrr_change": "Signed difference between current and previous MRR.",
    "mrr_movement_category": (
        "Kind of change: new, expansion, contraction, churned, reactivated, retained or no_activity."
    ),
    "calendar_year": "Year of the row's date, by which the table is partitioned; filter on it to skip other years.",
}
