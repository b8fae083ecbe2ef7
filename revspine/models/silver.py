"""Record-level silver models: accounts, subscriptions with their MRR, and invoices in USD."""

from revspine.functions.money import monthly_amount_sql, to_usd_sql
from revspine.functions.vocabulary import BASE_CURRENCY
from revspine.models import bronze
from revspine.models.model import SILVER, Model

ACCOUNTS = Model(
    name="int_account",
    layer=SILVER,
    description="The accounts that other models refer to.",
    columns=bronze.ACCOUNTS.columns,
    inputs=("stg_raw_accounts",),
    query="FROM {stg_raw_accounts}",
)

PRICED_SUBSCRIPTIONS = Model(
    name="int_subscription_priced",
    layer=SILVER,
    description="Subscription rows with their price per month and whether they are active today.",
    columns=(
        "subscription_id",
        "account_id",
        "plan_name",
        "plan_interval",
        "plan_price",
        "mrr_amount",
        "start_date",
        "end_date",
        "cancelled_at",
        "is_active",
    ),
    inputs=("stg_raw_subscriptions",),
    query=f"""
        FROM {{stg_raw_subscriptions}}
        |> EXTEND {monthly_amount_sql("plan_price", "plan_interval")} AS mrr_amount,
                  end_date IS NULL AND cancelled_at IS NULL AS is_active
    """,
)

USD_INVOICES = Model(
    name="int_invoice_usd",
    layer=SILVER,
    description="Invoice rows valued in USD at the rate of their own day; a day with two rates gives two rows.",
    columns=(
        "invoice_id",
        "account_id",
        "subscription_id",
        "amount",
        "amount_usd",
        "currency",
        "invoice_status",
        "invoice_date",
        "paid_at",
        "is_missing_fx_rate",
    ),
    inputs=("stg_raw_invoices", "stg_raw_exchange_rates"),
    query=f"""
        FROM {{stg_raw_invoices}}
        |> LEFT JOIN (
               FROM {{stg_raw_exchange_rates}}
               |> WHERE currency <> '{BASE_CURRENCY}'
               |> SELECT currency, rate_date AS invoice_date, rate_to_usd
           ) USING (currency, invoice_date)
        |> EXTEND {to_usd_sql("amount", "currency", "rate_to_usd")} AS amount_usd,
                  currency <> '{BASE_CURRENCY}' AND rate_to_usd IS NULL AS is_missing_fx_rate
    """,
)

MODELS = (ACCOUNTS, PRICED_SUBSCRIPTIONS, USD_INVOICES)
