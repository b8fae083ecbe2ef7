"""Subscription lifecycle analytics: plan transitions, survival, renewals and lineage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.money import MRR_TOTAL, coalesce_zero, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.operators.forest import with_roots
from revspine.operators.joins import skew_join
from revspine.operators.running import with_range_blocks, with_lag
from revspine.reports.standard import filter_recent_failures

RENEWAL_HORIZON_DAYS = 90


def plan_change_paths(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count plan-to-plan transitions within accounts and sum their MRR impact."""
    order_cols = ["start_date", "subscription_id", "plan_name", "mrr_amount"]
    started_subscriptions = subscriptions.filter(
        all_not_null("account_id", *order_cols) & (F.col("start_date") <= as_of)
    )
    # A bulk migration gives all of an account's records the same start date, so date-based blocks would be skewed.
    records = with_range_blocks(
        started_subscriptions.select("account_id", *order_cols).distinct(),
        ["account_id"],
        order_cols,
    )
    transitions = with_lag(
        records,
        ["account_id"],
        order_cols,
        F.col("block"),
        ["start_date", "plan_name", "mrr_amount"],
    )
    mrr_change = F.col("mrr_amount") - F.col("previous.mrr_amount")
    return (
        transitions.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.plan_name").alias("from_plan"),
            F.col("plan_name").alias("to_plan"),
            F.when(mrr_change > 0, "upgrade")
            .when(mrr_change < 0, "downgrade")
            .otherwise("lateral")
            .alias("direction"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("account_id").alias("account_count"),
            sum_or_zero(mrr_change, MRR_TOTAL).alias("mrr_change"),
            F.avg(F.datediff("start_date", "previous.start_date")).alias("mean_days"),
        )
    )


def compute_survival_curves(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves per plan and billing interval. Active subscriptions are right-censored."""
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    group_keys = ["plan_name", "plan_interval"]
    durations = (
        subscriptions.filter(
            (start_date <= as_of) & (end_date.isNull() | (end_date > start_date))
        )
        .groupBy(
            *group_keys,
            F.datediff(F.least(end_date, F.lit(as_of)), start_date).alias(
                "duration_days"
            )
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(end_date <= as_of).alias("ended_count"),
        )
    )
    plan_window = Window.partitionBy(*group_keys)
    conditional_survival = 1 - F.col("ended_count") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("leaving").over(plan_window.orderBy(F.desc("duration_days"))),
        )
        .filter(F.col("ended_count") > 0)
        .select(*group_keys, "duration_days", "at_risk", "ended_count")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(plan_window.orderBy("duration_days")),
        )
    )


def upcoming_renewals(
    subscriptions: DataFrame,
    invoices: DataFrame,
    as_of: date,
    horizon_days: int = RENEWAL_HORIZON_DAYS,
) -> DataFrame:
    """Find active annual subscriptions renewing within ``horizon_days``, with recent failed invoice counts by account."""
    months_to_this_year = (as_of.year - F.year("start_date")) * 12
    anniversary = F.add_months("start_date", months_to_this_year)
    renewal_date = F.when(anniversary > as_of, anniversary).otherwise(
        F.add_months("start_date", months_to_this_year + 12)
    )
    renewals = (
        subscriptions.filter(
            F.col("is_active")
            & (F.col("plan_interval") == "annual")
            & (F.col("start_date") <= as_of)
        )
        .select(
            "subscription_id",
            "account_id",
            "plan_name",
            "plan_price",
            renewal_date.alias("renewal_date"),
        )
        .withColumn("days_left", F.datediff("renewal_date", F.lit(as_of)))
        .filter(F.col("days_left") <= horizon_days)
    )
    failure_counts = (
        filter_recent_failures(invoices, as_of)
        .groupBy("account_id")
        .agg(F.count_distinct("invoice_id").alias("failed_invoice_count"))
    )
    return skew_join(renewals, failure_counts, ["account_id"]).withColumn(
        "failed_invoice_count", coalesce_zero("failed_invoice_count", "long")
    )


def build_subscription_lineage(subscriptions: DataFrame) -> DataFrame:
    """Link each subscription to its predecessor (which ended on its start date) and its root subscription."""
    unique_subscriptions = (
        subscriptions.filter(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.min("account_id").alias("account_id"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
    )
    # Keep one candidate per account and date to avoid a many-to-many join on large accounts.
    predecessors = (
        unique_subscriptions.filter(F.col("start_date") < F.col("end_date"))
        .groupBy("account_id", F.col("end_date").alias("start_date"))
        .agg(F.min("subscription_id").alias("predecessor_id"))
    )
    edges = skew_join(
        unique_subscriptions, predecessors, ["account_id", "start_date"]
    ).select("subscription_id", "predecessor_id", "start_date")
    return with_roots(
        edges,
        "subscription_id",
        "predecessor_id",
        F.struct("subscription_id", "start_date"),
    ).select(
        "subscription_id",
        "predecessor_id",
        F.col("root.subscription_id").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("root.start_date").alias("contract_start"),
    )
