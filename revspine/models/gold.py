"""Gold models: the materialized dimension and fact tables. Reports read these, never the upstream layers."""

from pyspark.sql import DataFrame

from revspine.models import monthly, silver
from revspine.models.model import GOLD, Model, Relations

DIM_ACCOUNT = Model(
    name="dim_account",
    layer=GOLD,
    description="Customer accounts, one row per source row.",
    columns=silver.ACCOUNTS.columns,
    inputs=("int_account",),
    query="FROM {int_account}",
)

FCT_SUBSCRIPTION = Model(
    name="fct_subscription",
    layer=GOLD,
    description="Subscription records with their MRR; an account may have several, also at the same time.",
    columns=silver.PRICED_SUBSCRIPTIONS.columns,
    inputs=("int_subscription_priced",),
    query="FROM {int_subscription_priced}",
)

FCT_INVOICE = Model(
    name="fct_invoice",
    layer=GOLD,
    description="Invoices in their own currency and in USD, with a flag for failed collection.",
    columns=(
        "invoice_id",
        "account_id",
        "subscription_id",
        "amount",
        "currency",
        "amount_usd",
        "invoice_status",
        "invoice_date",
        "paid_at",
        "is_failed",
    ),
    inputs=("int_invoice_usd",),
    query="FROM {int_invoice_usd} |> EXTEND invoice_status = 'failed' AS is_failed",
    dated_by="invoice_date",
)

FCT_ACCOUNT_MONTHLY_MRR = Model(
    name="fct_account_monthly_mrr",
    layer=GOLD,
    description="The source of all MRR history: each account at each month end, with its change and its kind.",
    columns=monthly.MRR_MOVEMENT.columns,
    inputs=("int_mrr_movement",),
    query="FROM {int_mrr_movement}",
    dated_by="month_start",
)

MODELS = (DIM_ACCOUNT, FCT_SUBSCRIPTION, FCT_INVOICE, FCT_ACCOUNT_MONTHLY_MRR)


def build_gold_tables(relations: Relations) -> dict[str, DataFrame]:
    """Build the gold DataFrames from the silver relations, keyed by table name, without writing them."""
    return {
        model.name: model.over(*(relations[name] for name in model.inputs))
        for model in MODELS
    }
