"""Bronze models: every source row, with normalized column names, types and casing. No joins or filters."""

from dataclasses import replace

from revspine.models.model import BRONZE, Model

ACCOUNTS = Model(
    name="stg_raw_accounts",
    layer=BRONZE,
    description="Every account row of the source, with country and status in a fixed case.",
    columns=(
        "account_id",
        "account_name",
        "country_code",
        "account_created_at",
        "account_status",
    ),
    inputs=("raw_accounts",),
    query="""
        FROM {raw_accounts}
        |> EXTEND upper(country) AS country_code, created_at AS account_created_at,
                  lower(status) AS account_status
    """,
)

SUBSCRIPTIONS = Model(
    name="stg_raw_subscriptions",
    layer=BRONZE,
    description="Every subscription row of the source, with the plan words in lower case.",
    columns=(
        "subscription_id",
        "account_id",
        "plan_name",
        "plan_interval",
        "plan_price",
        "start_date",
        "end_date",
        "cancelled_at",
    ),
    inputs=("raw_subscriptions",),
    query="""
        FROM {raw_subscriptions}
        |> SET plan_name = lower(plan_name), plan_interval = lower(plan_interval),
               plan_price = plan_price::DECIMAL(12, 6)
    """,
)

INVOICES = Model(
    name="stg_raw_invoices",
    layer=BRONZE,
    description="Every invoice row of the source, with currency and status in a fixed case.",
    columns=(
        "invoice_id",
        "account_id",
        "subscription_id",
        "amount",
        "currency",
        "invoice_status",
        "invoice_date",
        "paid_at",
    ),
    inputs=("raw_invoices",),
    query="""
        FROM {raw_invoices}
        |> SET amount = amount::DECIMAL(12, 6), currency = upper(currency)
        |> EXTEND lower(status) AS invoice_status
    """,
)

EXCHANGE_RATES = Model(
    name="stg_raw_exchange_rates",
    layer=BRONZE,
    description="Every daily exchange rate of the source, with the currency in upper case.",
    columns=("rate_date", "currency", "rate_to_usd"),
    inputs=("raw_exchange_rates",),
    query="""
        FROM {raw_exchange_rates}
        |> SET currency = upper(currency), rate_to_usd = rate_to_usd::DECIMAL(12, 6)
    """,
)

MODELS = (ACCOUNTS, SUBSCRIPTIONS, INVOICES, EXCHANGE_RATES)

# Not part of the daily build: invoices ingested from CSV, staged with the same rules.
DELIVERED_INVOICES = replace(
    INVOICES,
    name="stg_delivered_invoices",
    description="Every sound invoice line of a CSV delivery, typed and with a fixed letter case.",
    columns=("line_id", *INVOICES.columns),
)
