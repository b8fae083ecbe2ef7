"""Month-end close: build the analytics, finance and audit tables from the stored gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.analytics import growth, retention
from revspine.audits.invoices import find_duplicate_charges, find_unbilled_periods
from revspine.concurrency import map_concurrently
from revspine.finance import receivables, revenue
from revspine.functions.dates import last_closed_month, truncate_to_month
from revspine.functions.money import USD_TOTAL, coalesce_zero
from revspine.functions.nulls import all_not_null
from revspine.models.warehouse import StoredGold, Warehouse
from revspine.operators.joins import skew_join

SUMMARY_TABLE = "finance.closed_months"


def close_months(gold: StoredGold, warehouse: Warehouse) -> DataFrame:
    """Overwrite the month-end tables in ``warehouse``, then publish and return the summary."""
    as_of, mrr_steps = gold.as_of, gold.mrr_steps()
    subscriptions = gold["fct_subscription"]
    invoices = gold["fct_invoice"]
    tables = {
        "analytics.mrr_bridge": (
            growth.compute_mrr_bridge(mrr_steps, gold["int_date_spine"]),
            "From opening to closing MRR.",
        ),
        "analytics.arr_by_cohort": (
            retention.compute_cohort_arr(mrr_steps, as_of),
            "ARR of each monthly cohort as it ages.",
        ),
        "finance.revenue_recognition": (
            revenue.compute_recognized_revenue(invoices, subscriptions, as_of),
            "Billed, recognized and deferred USD per month.",
        ),
        "finance.receivables_aging": (
            receivables.compute_aging(invoices, as_of),
            "Unpaid USD per account, by age.",
        ),
        "audits.double_billed_invoices": (
            find_duplicate_charges(invoices),
            "Charges that were invoiced more than once.",
        ),
        "audits.unbilled_subscription_periods": (
            find_unbilled_periods(subscriptions, invoices, as_of),
            "Billing dates for which no invoice was raised.",
        ),
    }
    tags = {"frequency": "monthly", "as_of": as_of.isoformat()}
    published = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.publish(name, *tables[name], tags),
        tables,
    )
    summary = summarize_closed_months(
        published["analytics.mrr_bridge"], invoices, gold["dim_account"], as_of
    )
    return warehouse.publish(
        SUMMARY_TABLE,
        summary,
        "Closing MRR, billings and cash of each closed month.",
        tags,
    )


def summarize_closed_months(
    mrr_bridge: DataFrame, invoices: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each closed month: closing MRR, USD billed and collected, and unconverted and orphaned invoice counts."""
    invoice_month = truncate_to_month("invoice_date").alias("month_start")
    billed = invoices.groupBy(invoice_month).agg(
        F.sum("amount_usd").alias("billed_usd"),
        F.count_if(F.isnull("amount_usd")).alias("unconverted_count"),
    )
    collected = (
        invoices.filter(F.col("invoice_status") == "paid")
        .groupBy(truncate_to_month(F.to_date("paid_at")).alias("month_start"))
        .agg(F.sum("amount_usd").alias("collected_usd"))
    )
    invoice_counts = (
        invoices.filter(all_not_null("account_id"))
        .groupBy("account_id", invoice_month)
        .count()
    )
    orphan_counts = (
        skew_join(
            invoice_counts,
            accounts.select("account_id").distinct(),
            ["account_id"],
            "left_anti",
        )
        .groupBy("month_start")
        .agg(F.sum("count").alias("unknown_account_count"))
    )
    summary = mrr_bridge.filter(F.col("month_start") <= last_closed_month(as_of))
    for metrics_df in (billed, collected, orphan_counts):
        summary = summary.join(metrics_df, "month_start", "left")
    return summary.select(
        "month_start",
        "closing_mrr",
        *(
            coalesce_zero(name, USD_TOTAL).alias(name)
            for name in ("billed_usd", "collected_usd")
        ),
        *(
            coalesce_zero(name, "long").alias(name)
            for name in ("unconverted_count", "unknown_account_count")
        ),
    )
