"""Segmentation of paying accounts by size, tenure and payment reliability."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.dates import month_end, is_active_on
from revspine.functions.money import ACCOUNT_MRR, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.prediction.training import feature_array, fit_and_save, predict
from revspine.workspace import materialize

SEGMENT_COUNT = 5


def segment_accounts(
    subscriptions: DataFrame, invoices: DataFrame, as_of: date, model_dir: str
) -> DataFrame:
    """Cluster accounts with positive MRR at the current month end, using k-means on standardized features."""
    profiles = materialize(
        _build_account_profiles(subscriptions, invoices, month_end(as_of)),
        "account-profiles",
    )
    features = [F.col("tenure_days"), F.col("failed_share"), F.log("current_mrr")]
    stats = profiles.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if stats[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))

    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    kmeans = KMeans(
        k=SEGMENT_COUNT, seed=1, maxIter=50, tol=0.01, predictionCol="segment"
    )
    model = fit_and_save(kmeans, profiles.select(feature_array(z_scores)), model_dir)
    return predict(model, profiles, z_scores)


def _build_account_profiles(
    subscriptions: DataFrame, invoices: DataFrame, snapshot_date: date
) -> DataFrame:
    paying_accounts = (
        subscriptions.filter(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(
            sum_or_zero(
                "mrr_amount", ACCOUNT_MRR, where=is_active_on(snapshot_date)
            ).alias("current_mrr"),
            F.datediff(F.lit(snapshot_date), F.min("start_date")).alias("tenure_days"),
        )
        .filter(F.col("current_mrr") > 0)
    )
    failure_rates = invoices.groupBy("account_id").agg(
        (F.count_if(F.col("invoice_status") == "failed") / F.count("*")).alias(
            "failed_share"
        )
    )
    return paying_accounts.join(failure_rates, "account_id", "left").fillna(
        {"failed_share": 0.0}
    )
