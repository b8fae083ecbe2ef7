"""Report queries over the gold fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revspine.functions.dates import shift_months
from revspine.functions.money import (
    ACCOUNT_MRR,
    MRR_OPERAND,
    MRR_TOTAL,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from revspine.functions.vocabulary import MRR_CHANGE_CATEGORIES
from revspine.operators.frames import union_all

TOTAL_LABEL = "TOTAL"
NET_CHANGE_LABEL = "net_mrr_change"

# Lookback window in which a failed invoice flags its account as at risk.
FAILURE_LOOKBACK_MONTHS = 3


def mrr_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Return the MRR and count of active subscriptions per plan."""
    return (
        subscriptions.filter("is_active")
        .groupBy("plan_name")
        .agg(
            F.sum("mrr_amount").alias("mrr"),
            F.count("*").alias("active_subscription_count"),
        )
    )


def mrr_by_plan_with_total(subscriptions: DataFrame) -> DataFrame:
    """Return :func:`mrr_by_plan` plus a grand total row, included even if no subscription is active."""
    plan_totals = mrr_by_plan(subscriptions)
    grand_total = plan_totals.agg(
        F.lit(TOTAL_LABEL).alias("plan_name"),
        F.sum("mrr").cast(ACCOUNT_MRR).alias("mrr"),
        sum_or_zero("active_subscription_count", "long").alias(
            "active_subscription_count"
        ),
    )
    return plan_totals.unionByName(grand_total)


def movement_by_month(account_months: DataFrame) -> DataFrame:
    """Return the monthly MRR change for each category that affects revenue, plus the net change."""
    month = "month_start"
    category = "mrr_movement_category"
    return (
        account_months.filter(F.col(category).isin(*MRR_CHANGE_CATEGORIES))
        .groupingSets([[month, category], [month]], month, category)
        .agg(sum_or_zero("mrr_change", MRR_TOTAL).alias("mrr_amount"))
        .fillna({category: NET_CHANGE_LABEL})
    )


def retention_by_month(account_months: DataFrame) -> DataFrame:
    """Return net retention: current MRR from last month's paying accounts, as a percentage of last month's MRR.

    Expansion is included, so the rate can exceed 100%.
    """
    monthly_mrr = account_months.groupBy("month_start").agg(
        sum_or_zero("current_mrr", MRR_OPERAND, where=F.col("previous_mrr") > 0).alias(
            "retained"
        ),
        sum_or_zero("previous_mrr", MRR_OPERAND).alias("base"),
    )
    # Truncate to three decimal places with integer division to avoid double rounding.
    scaled_rate = F.expr("(retained::DECIMAL(31, 10) * 100000) div nullif(base, 0)")
    return monthly_mrr.select(
        "month_start",
        F.col("retained").cast(MRR_TOTAL).alias("retained_mrr_this_month"),
        F.col("base").cast(MRR_TOTAL).alias("total_mrr_last_month"),
        (scaled_rate.cast(DecimalType(20, 0)) / 1000)
        .cast(DecimalType(20, 2))
        .alias("mrr_retention_rate_pct"),
    )


def monthly_totals(account_months: DataFrame) -> DataFrame:
    """Return total MRR, paying account count and net MRR change per month."""
    return account_months.groupBy("month_start").agg(
        sum_or_zero("current_mrr", MRR_TOTAL).alias("total_mrr"),
        F.count_if(F.col("current_mrr") > 0).alias("paying_accounts"),
        sum_or_zero("mrr_change", MRR_TOTAL).alias("net_mrr_change"),
    )


def lookback_start(as_of: date) -> date:
    """Return the inclusive start date of the failed-invoice lookback window."""
    return shift_months(as_of, -FAILURE_LOOKBACK_MONTHS)


def filter_recent_failures(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return failed invoices since the start of the lookback window, including future-dated ones."""
    return invoices.filter(
        (F.col("invoice_status") == "failed")
        & (F.col("invoice_date") >= lookback_start(as_of))
    )


def failing_accounts(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return the accounts with a recently failed invoice, along with their current MRR."""
    return (
        _summarize_accounts(invoices, subscriptions, as_of)
        .filter("has_failed")
        .select("account_id", "current_mrr", "has_active_subscription")
    )


def failure_exposure(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return one row with the number of accounts with a recently failed invoice and their share of total MRR."""
    has_failed = F.col("has_failed")
    at_risk = sum_or_zero("current_mrr", MRR_TOTAL, where=has_failed)
    return _summarize_accounts(invoices, subscriptions, as_of).agg(
        F.count_if(has_failed).alias("account_count"),
        F.count_if(has_failed & F.col("has_active_subscription")).alias(
            "active_account_count"
        ),
        at_risk.alias("mrr_at_risk"),
        safe_divide(at_risk, F.sum("active_mrr")).alias("mrr_share"),
    )


def _summarize_accounts(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate failed invoices and active MRR to one row per account in a single shuffle."""
    failures = filter_recent_failures(invoices, as_of).select("account_id", "is_failed")
    active = subscriptions.filter("is_active").select(
        "account_id", "is_active", "mrr_amount"
    )
    # Rows with a null account_id are grouped together but must not be treated as one account.
    has_account_id = F.col("account_id").isNotNull()
    return (
        union_all([failures, active])
        .groupBy("account_id")
        .agg(
            (F.count("is_failed") > 0).alias("has_failed"),
            (has_account_id & (F.count("is_active") > 0)).alias(
                "has_active_subscription"
            ),
            F.sum("mrr_amount").alias("active_mrr"),
        )
        .withColumn(
            "current_mrr",
            coalesce_zero(F.when(has_account_id, F.col("active_mrr")), ACCOUNT_MRR),
        )
    )
