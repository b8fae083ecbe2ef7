"""Backfill point-in-time daily metrics for a date range, using only the data loaded by each day.

Metrics are not recomputed per day. Each record version is valid from its load date until a newer
version is loaded. That interval yields two signed deltas, and running sums give the daily totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.money import ACCOUNT_MRR, MRR_OPERAND, MRR_TOTAL, coalesce_zero
from revspine.functions.nulls import all_not_null
from revspine.incremental.loads import CHANGE_ORDER
from revspine.models import bronze, silver
from revspine.models.billing import Billing
from revspine.operators.frames import union_all
from revspine.operators.joins import skew_join
from revspine.reports.standard import FAILURE_LOOKBACK_MONTHS, filter_recent_failures
from revspine.sources.schemas import CHANGE_HEADER

_HEADER_COLUMNS = tuple(CHANGE_HEADER.names)


def compute_daily_metrics(billing: Billing, start: date, end: date) -> DataFrame:
    """Compute the count and MRR of active subscriptions and of accounts with a recent failure, per ``run_date``."""
    if start > end:
        raise ValueError(
            f"The first day to backfill, {start}, lies after the last, {end}."
        )
    staged = bronze.SUBSCRIPTIONS.over(
        billing["subscription_changes"], keep=_HEADER_COLUMNS
    )
    active = _get_version_intervals(
        billing["fct_subscription"].filter("is_active"),
        silver.PRICED_SUBSCRIPTIONS.over(staged, keep=_HEADER_COLUMNS),
        "subscription_id",
        ["account_id", "is_active", "mrr_amount"],
    ).filter("is_active")
    failed = _get_version_intervals(
        filter_recent_failures(billing["stg_raw_invoices"], start),
        bronze.INVOICES.over(billing["invoice_changes"], keep=_HEADER_COLUMNS),
        "invoice_id",
        ["account_id", "invoice_status", "invoice_date"],
    )
    failed = filter_recent_failures(failed, start).withColumn(
        "known_to", F.least("known_to", _lookback_expiry_date("invoice_date"))
    )

    deltas = _compute_daily_deltas(
        _compute_account_deltas(union_all([active, failed]), start, end)
    )
    day_offsets = deltas.sparkSession.range((end - start).days + 1)
    date_spine = day_offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date")
    )
    window = Window.orderBy("run_date")
    metric_types = {
        name: "long" if name.endswith("_count") else MRR_TOTAL
        for name in deltas.columns[1:]
    }
    totals = (
        coalesce_zero(F.sum(name).over(window), dtype).alias(name)
        for name, dtype in metric_types.items()
    )
    return date_spine.join(deltas, "run_date", "left").select("run_date", *totals)


def _get_version_intervals(
    snapshot: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each record version that was ever current, valid from ``known_from`` until ``known_to`` (exclusive)."""
    window = Window.partitionBy(key).orderBy("known_from")
    daily_changes = changes.groupBy(key, F.to_date("loaded_at").alias("known_from"))
    versions = (
        daily_changes.agg(
            F.max(F.struct(*CHANGE_ORDER, "is_deleted", *columns)).alias("version")
        )
        .withColumns(
            {
                "version": F.max("version").over(window),
                "known_to": F.lead("known_from").over(window),
            }
        )
        .filter("NOT version.is_deleted")
        .select(*(f"version.{name}" for name in columns), "known_from", "known_to")
    )
    first_changes = changes.groupBy(key).agg(
        F.to_date(F.min("loaded_at")).alias("known_to")
    )
    return union_all(
        [
            versions,
            skew_join(snapshot, first_changes, [key]).select(*columns, "known_to"),
        ]
    )


def _lookback_expiry_date(date_column: str) -> Column:
    """Return the first day an invoice falls outside the lookback window, allowing for different month lengths."""
    next_day = F.date_add(date_column, 1)
    shifted_date = F.add_months(next_day, FAILURE_LOOKBACK_MONTHS)
    return F.date_add(shifted_date, (F.day(shifted_date) < F.day(next_day)).cast("int"))


def _compute_account_deltas(intervals: DataFrame, start: date, end: date) -> DataFrame:
    """Compute daily deltas per account. Pre-aggregating limits even the largest account to one row per day."""
    sign = F.col("sign")
    return (
        intervals.withColumn("known_from", F.greatest("known_from", F.lit(start)))
        .filter("known_to IS NULL OR known_to > known_from")
        .selectExpr("*", "stack(2, known_from, 1, known_to, -1) AS (run_date, sign)")
        .filter(F.col("run_date") <= end)
        .groupBy("account_id", "run_date")
        .agg(
            F.sum(F.when(F.col("is_active"), sign)).alias("subscriptions"),
            coalesce_zero(F.sum(sign * F.col("mrr_amount")), ACCOUNT_MRR).alias("mrr"),
            F.sum(F.when(all_not_null("invoice_date"), sign).otherwise(0)).alias(
                "failures"
            ),
        )
    )


def _compute_daily_deltas(account_deltas: DataFrame) -> DataFrame:
    """Compute the daily change in each of the four metrics."""
    window = Window.partitionBy("account_id").orderBy("run_date")
    has_failed = F.sum("failures").over(window) > 0
    at_risk = coalesce_zero(
        F.when(has_failed & all_not_null("account_id"), F.sum("mrr").over(window)),
        MRR_OPERAND,
    )
    state_columns = {"failed": has_failed.cast("int"), "at_risk": at_risk}
    return (
        account_deltas.withColumns(state_columns)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(window)
                for name in state_columns
            }
        )
        .groupBy("run_date")
        .agg(
            F.sum("subscriptions").alias("active_subscription_count"),
            F.sum("mrr").alias("current_mrr"),
            F.sum("failed").alias("failed_account_count"),
            F.sum("at_risk").alias("mrr_at_risk"),
        )
    )
