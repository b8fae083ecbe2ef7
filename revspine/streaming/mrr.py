"""Consumers of the subscription feed: live MRR by plan and daily MRR movement."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.functions.money import ACCOUNT_MRR, MRR_TOTAL, coalesce_zero, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.incremental.facts import priced_changes
from revspine.incremental.loads import CHANGE_ORDER, with_null_change_order
from revspine.streaming.state import RunningTotals, build_before_after_images

# Window partition keys. The sign separates a subscription's history before a batch from its history after it.
_HISTORY_KEYS = "subscription_id", "sign"


class LiveMrrByPlan:
    """Active MRR per plan. Each batch retracts its subscriptions' previous contributions and adds the current ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self._plans = RunningTotals(spark, f"{folder}/plans", ["plan_name"])

    @staticmethod
    def opening(subscriptions: DataFrame) -> DataFrame:
        """Build initial events from the subscription fact table: active MRR and counts per subscription and plan."""
        active = subscriptions.filter("is_active").groupBy(
            "subscription_id", "plan_name"
        )
        counts = F.count("mrr_amount").alias("priced"), F.count("*").alias("active")
        return with_null_change_order(
            active.agg(sum_or_zero("mrr_amount", ACCOUNT_MRR).alias("worth"), *counts)
        )

    @staticmethod
    def events(changes: DataFrame) -> DataFrame:
        """Map each raw change to the subscription's resulting contribution to MRR and counts."""
        counts = {
            "priced": (_is_active() & all_not_null("mrr_amount")).cast("long"),
            "active": _is_active().cast("long"),
        }
        contributions = priced_changes(changes).withColumns(
            {"worth": _active_mrr(), **counts}
        )
        return contributions.select(
            "subscription_id", "plan_name", "worth", *counts, *CHANGE_ORDER
        )

    def apply(self, histories: DataFrame, label: str) -> None:
        """Apply a batch's deltas to the plan totals."""
        recency_rank = F.rank().over(
            Window.partitionBy(*_HISTORY_KEYS).orderBy(*map(F.desc, CHANGE_ORDER))
        )
        adjustments = (
            build_before_after_images(histories)
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .select(
                "plan_name",
                _apply_sign(F.col("worth")).alias("mrr"),
                (F.col("sign") * F.col("priced")).alias("priced_count"),
                (F.col("sign") * F.col("active")).alias("active_subscription_count"),
            )
        )
        self._plans.add(adjustments, label)

    def read(self) -> DataFrame:
        """Return the current totals for plans with at least one active subscription."""
        return (
            self._plans.read()
            .filter("active_subscription_count > 0")
            .select(
                "plan_name",
                F.when(F.col("priced_count") > 0, F.col("mrr"))
                .cast(ACCOUNT_MRR)
                .alias("mrr"),
                "active_subscription_count",
            )
        )


class DailyMrrMovement:
    """Gains and losses in active MRR per change date.

    Each change contributes its delta from the previous one, so a late-arriving change also affects
    the totals on the next change's date. Each batch therefore retracts its subscriptions' previous
    deltas from the daily totals and adds the recomputed ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._days = RunningTotals(spark, f"{folder}/days", ["day"])

    @staticmethod
    def opening(subscriptions: DataFrame) -> DataFrame:
        """Build initial events from the subscription fact table: active MRR per subscription."""
        active = subscriptions.filter(
            F.col("is_active") & all_not_null("subscription_id")
        )
        return with_null_change_order(
            active.groupBy("subscription_id").agg(
                sum_or_zero("mrr_amount", ACCOUNT_MRR).alias("worth")
            )
        )

    @staticmethod
    def events(changes: DataFrame) -> DataFrame:
        """Map each raw change to the subscription's resulting active MRR, in the ``worth`` column."""
        return priced_changes(changes).select(
            "subscription_id", _active_mrr().alias("worth"), *CHANGE_ORDER
        )

    def apply(self, histories: DataFrame, label: str) -> None:
        """Apply a batch's deltas to the daily totals."""
        zero, delta = F.lit(0), F.col("delta")
        previous_mrr = F.lag("worth").over(
            Window.partitionBy(*_HISTORY_KEYS).orderBy(*CHANGE_ORDER)
        )
        with_deltas = build_before_after_images(histories).withColumn(
            "delta", F.col("worth") - F.coalesce(previous_mrr, zero)
        )
        adjustments = with_deltas.filter(all_not_null("change_id")).select(
            F.to_date("changed_at").alias("day"),
            F.col("sign").alias("change_count"),
            _apply_sign(F.greatest(delta, zero)).alias("gained_mrr"),
            _apply_sign(F.least(delta, zero)).alias("lost_mrr"),
            _apply_sign(delta).alias("net_mrr"),
        )
        self._days.add(adjustments, label)

    def read(self) -> DataFrame:
        """Return the MRR movement for each day with at least one change."""
        return self._days.read()


def _is_active() -> Column:
    return F.col("is_active") & ~F.col("is_deleted")


def _active_mrr() -> Column:
    return coalesce_zero(F.when(_is_active(), F.col("mrr_amount")), ACCOUNT_MRR)


def _apply_sign(amount: Column) -> Column:
    return F.when(F.col("sign") > 0, amount).otherwise(-amount).cast(MRR_TOTAL)
