"""Churn prediction: the probability that an account has no active subscription in three months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.dates import month_end, calendar_months_between, is_active_on
from revspine.functions.nulls import all_not_null
from revspine.prediction.training import (
    fit_classifier,
    positive_probability,
    predict,
    tier_number,
)
from revspine.workspace import materialize

HORIZON_MONTHS = 3
TRAINING_PERIODS = 4


def predict_churn_risk(
    subscriptions: DataFrame, invoices: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Return the churn probability and actual label for each account active on ``cutoff``, a month end.

    The model is trained on earlier snapshots, spaced one horizon apart, whose labels were known by the cutoff.
    """
    training_dates = [
        month_end(cutoff, -HORIZON_MONTHS * period)
        for period in range(1, TRAINING_PERIODS + 1)
    ]
    snapshots = materialize(
        _build_snapshots(subscriptions, invoices, [cutoff, *training_dates]),
        "churn-snapshots",
    )
    model = fit_classifier(
        snapshots.filter(F.col("day") < cutoff), _build_features(), "churned", model_dir
    )
    return predict(
        model, snapshots.filter(F.col("day") == cutoff), _build_features()
    ).select("account_id", "churned", positive_probability().alias("churn_probability"))


def _build_snapshots(
    subscriptions: DataFrame, invoices: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Build point-in-time features and the churn label for each active account on each snapshot date."""
    snapshot_date = F.col("day")
    is_active = is_active_on(snapshot_date)
    has_cancellation = (F.col("cancelled_at").cast("date") <= snapshot_date).eqNullSafe(
        True
    )
    is_annual = is_active & (F.col("plan_interval") == "annual")
    renews_soon = (
        calendar_months_between(snapshot_date, "start_date") % 12 >= 12 - HORIZON_MONTHS
    )
    accounts = (
        subscriptions.filter(all_not_null("account_id"))
        .withColumn("day", F.explode(F.lit(snapshot_dates)))
        .withColumn("horizon", F.last_day(F.add_months(snapshot_date, HORIZON_MONTHS)))
        .filter(F.col("start_date") <= F.col("horizon"))
        .groupBy("account_id", "day")
        .agg(
            F.count_if(is_active).alias("running"),
            F.count_if(is_active & has_cancellation).alias("noticed"),
            F.count_if(is_annual & renews_soon).alias("renewing"),
            F.count_if(is_annual & ~renews_soon).alias("locked_in"),
            F.max(F.when(is_active, tier_number())).alias("tier"),
            F.min("start_date").alias("first_start"),
            (F.count_if(is_active_on(F.col("horizon"))) == 0).alias("churned"),
        )
        .filter(F.col("running") > 0)
    )
    age_days = F.datediff(snapshot_date, "invoice_date")
    failed_invoice_counts = (
        invoices.filter(
            (F.col("invoice_status") == "failed")
            & (F.col("invoice_date") <= max(snapshot_dates))
        )
        .withColumn("day", F.explode(F.lit(snapshot_dates)))
        .filter(age_days.between(0, 365))
        .groupBy("account_id", "day")
        .agg(
            *(
                F.count_if(age_days <= lookback).alias(f"failed_{lookback}")
                for lookback in (31, 92, 365)
            )
        )
    )
    return accounts.join(failed_invoice_counts, ["account_id", "day"], "left").fillna(0)


def _build_features() -> list[Column]:
    return [
        F.col("running") > 1,
        F.col("noticed") == F.col("running"),
        F.col("renewing") > 0,
        F.col("locked_in") > 0,
        F.col("tier") == 2,
        F.col("tier") == 3,
        F.rint(F.log1p(calendar_months_between("day", "first_start")) * 10),
        *(F.least(name, F.lit(3)) for name in ("failed_31", "failed_92", "failed_365")),
    ]
