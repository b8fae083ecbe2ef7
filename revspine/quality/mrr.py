"""Invariants of the account-month fact table, regardless of how it was built or refreshed."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import month_end, month_start
from revspine.functions.money import MRR_OPERAND, MRR_TOTAL, sum_or_zero
from revspine.operators.frames import union_all

RECONCILIATION_TOLERANCE = Decimal("0.001")


def has_category_mismatch() -> Column:
    """Return whether a fact row's movement category is inconsistent with its current and previous MRR."""
    current_mrr = F.col("current_mrr")
    previous_mrr = F.col("previous_mrr")
    category = F.col("mrr_movement_category")
    return ~(
        F.when(category == "no_activity", (current_mrr == 0) & (previous_mrr == 0))
        .when(category == "retained", current_mrr == previous_mrr)
        .when(category == "expansion", current_mrr > previous_mrr)
        .when(
            category == "contraction", (current_mrr < previous_mrr) & (current_mrr != 0)
        )
        .when(category == "churned", (current_mrr == 0) & (previous_mrr != 0))
        .when(category.isin("new", "reactivated"), previous_mrr == 0)
    )


def reconcile_mrr(
    account_months: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    tolerance: Decimal = RECONCILIATION_TOLERANCE,
) -> DataFrame:
    """Reconcile current-month MRR between the two gold facts, with ``tolerance`` relative to the account-month total.

    The ``declared`` variant includes every subscription that has not ended by month end. The ``started``
    variant excludes those that start after month end, which the account-month fact cannot contain yet.
    """
    period_end = month_end(as_of)
    current_month_df = account_months.filter(
        F.col("month_start") == month_start(as_of)
    ).select("current_mrr")
    open_subscriptions = subscriptions.filter(
        F.col("end_date").isNull() | (F.col("end_date") > period_end)
    )
    totals = union_all(
        [current_month_df, open_subscriptions.select("mrr_amount", "start_date")]
    ).agg(
        sum_or_zero("current_mrr", MRR_OPERAND).alias("fact_mrr"),
        sum_or_zero("mrr_amount", MRR_OPERAND).alias("declared"),
        sum_or_zero(
            "mrr_amount", MRR_OPERAND, where=F.col("start_date") <= period_end
        ).alias("started"),
    )
    difference = F.col("subscription_mrr") - F.col("fact_mrr")
    return totals.unpivot(
        "fact_mrr", ["declared", "started"], "variant", "subscription_mrr"
    ).select(
        "variant",
        F.col("fact_mrr").cast(MRR_TOTAL),
        F.col("subscription_mrr").cast(MRR_TOTAL),
        difference.cast(MRR_TOTAL).alias("difference"),
        (F.abs(difference) <= F.abs("fact_mrr") * F.lit(tolerance)).alias("passed"),
    )


def count_history_mismatches(account_months: DataFrame) -> DataFrame:
    """Count, per month, the fact rows that are inconsistent with their account's history.

    :func:`has_category_mismatch` is a row-level check, so it cannot detect a missing month, a previous
    MRR that differs from the prior month's value, or a reactivation misclassified as a new account.
    """
    current_mrr = F.col("current_mrr")
    previous_mrr = F.col("previous_mrr")
    category = F.col("mrr_movement_category")
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    has_prior_mrr = (
        F.count_if(current_mrr > 0).over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    mismatch_flags = {
        "calendar_breaks": F.add_months(F.lag("month_start").over(account_window), 1)
        != F.col("month_start"),
        "carry_breaks": ~previous_mrr.eqNullSafe(
            F.lag(current_mrr, default=0).over(account_window)
        ),
        "change_breaks": ~F.col("mrr_change").eqNullSafe(current_mrr - previous_mrr),
        "category_breaks": has_category_mismatch()
        | F.when(category == "new", has_prior_mrr)
        .when(category == "reactivated", ~has_prior_mrr)
        .when(category.isin("expansion", "retained"), previous_mrr <= 0),
    }
    return (
        account_months.withColumns(mismatch_flags)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in mismatch_flags)
        )
    )
