"""Check that the models outperform their baselines on a holdout period without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from revspine.models.billing import Billing
from revspine.prediction import churn, forecast, jobs, payments
from revspine.sinks.tables import VersionedFolder
from tests.support import (
    invoice,
    get_reference_rows,
    collect_sorted_rows,
    subscription,
    write_sources,
)

# Reference queries for the rows and observed values that each job must return alongside its predictions.
OBSERVED_OUTCOMES_BY_MODEL = {
    "churn_risk_model": "observed_churn",
    "invoice_failure_model": "observed_invoice_failures",
    "days_to_pay_model": "observed_days_to_pay",
    "mrr_forecast": "observed_country_mrr",
    "account_segments": "paying_account_profiles",
}


def get_validated_result(spark, source_dir, job):
    result = getattr(jobs, job)(spark, source_dir).toArrow()
    assert collect_sorted_rows(result, *result.column_names[:-1]) == get_reference_rows(
        source_dir, OBSERVED_OUTCOMES_BY_MODEL[job]
    )
    predictions = result.columns[-1].to_numpy()
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
    return result.to_pandas()


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_estimates(left, right, *key_columns):
    left, right = (
        collect_sorted_rows(df, *key_columns, df.columns[-1]) for df in (left, right)
    )
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx([row[-1] for row in right])


@pytest.mark.parametrize("job", OBSERVED_OUTCOMES_BY_MODEL)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_dir, job):
    get_validated_result(spark, odd_dir, job)


@pytest.mark.parametrize(
    ("job", "tolerance"), [("churn_risk_model", 0.02), ("invoice_failure_model", 0.015)]
)
def test_classifier_meets_auc_threshold_and_is_calibrated(
    spark, large_dir, job, tolerance
):
    result = get_validated_result(spark, large_dir, job)
    labels = result.iloc[:, 1]
    scores = result.iloc[:, 2]
    assert area_under_roc(labels, scores) >= 0.62
    assert scores.mean() == pytest.approx(labels.mean(), abs=tolerance)


def test_days_to_pay_outperforms_median_baseline(spark, large_dir):
    result = get_validated_result(spark, large_dir, "days_to_pay_model")
    [(median,)] = get_reference_rows(large_dir, "baseline_days_to_pay")
    assert (result.actual_days - result.predicted_days).abs().mean() <= 0.8 * (
        result.actual_days - median
    ).abs().mean()


def test_forecast_outperforms_naive_baseline(spark, large_dir):
    result = get_validated_result(spark, large_dir, "mrr_forecast")
    last_mrr_by_country = dict(get_reference_rows(large_dir, "baseline_country_mrr"))
    actual = result.actual_mrr.astype(float)
    naive_forecast = result.country_code.map(last_mrr_by_country)
    assert (actual - result.forecast_mrr).abs().sum() <= 0.7 * (
        actual - naive_forecast
    ).abs().sum()


def test_segments_are_five_compact_clusters(spark, large_dir):
    result = get_validated_result(spark, large_dir, "account_segments")
    features = np.column_stack(
        [
            result.tenure_days,
            result.failed_share,
            np.log(result.current_mrr.astype(float)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


def test_churn_scores_ignore_data_after_cutoff(spark, odd_dir, tmp_path):
    billing = Billing.read(spark, odd_dir)
    cutoff = date(2025, 2, 28)
    subscriptions_df = billing["fct_subscription"]
    invoices_df = billing["stg_raw_invoices"]
    point_in_time_df = subscriptions_df.where(
        F.col("start_date") <= cutoff
    ).withColumns(
        {
            column: F.when(F.to_date(column) <= cutoff, F.col(column))
            for column in ("end_date", "cancelled_at")
        }
    )
    assert_same_estimates(
        churn.predict_churn_risk(subscriptions_df, invoices_df, cutoff, str(tmp_path)),
        churn.predict_churn_risk(
            point_in_time_df,
            invoices_df.where(F.col("invoice_date") <= cutoff).drop("paid_at"),
            cutoff,
            str(tmp_path),
        ),
        "account_id",
    )
    assert (
        LogisticRegressionModel.load(
            VersionedFolder(spark, str(tmp_path)).latest().path
        ).numClasses
        == 2
    )


def test_failure_scores_ignore_outcomes_on_or_after_invoice_date(
    spark, odd_dir, tmp_path
):
    billing = Billing.read(spark, odd_dir)
    cutoff = date(2025, 3, 15)
    invoices_df = billing["stg_raw_invoices"]
    status = F.col("invoice_status")
    flipped_status = F.when(status == "paid", "failed").when(status == "failed", "paid")
    flipped_df = invoices_df.withColumn(
        "invoice_status",
        F.when(F.col("invoice_date") >= cutoff, flipped_status).otherwise(status),
    )
    issued_by_cutoff_df = invoices_df.where(
        (F.col("invoice_date") <= cutoff) & flipped_status.isNotNull()
    )
    scores = (
        payments.predict_failure_risk(
            df, billing["fct_subscription"], date(2025, 1, 1), str(tmp_path)
        )
        for df in (invoices_df, flipped_df)
    )
    assert_same_estimates(
        *(df.join(issued_by_cutoff_df, "invoice_id", "left_semi") for df in scores),
        "invoice_id",
    )


def test_days_to_pay_ignores_payments_in_holdout_period(spark, odd_dir, tmp_path):
    billing = Billing.read(spark, odd_dir)
    holdout_start = date(2025, 1, 1)
    invoices_df = billing["stg_raw_invoices"]
    delayed_df = invoices_df.withColumn(
        "paid_at",
        F.expr("IF(year(paid_at) < 2025, paid_at, paid_at + INTERVAL 50 DAYS)"),
    )
    subscriptions_df = billing["fct_subscription"]
    predictions = (
        payments.predict_payment_delay(
            df, subscriptions_df, holdout_start, str(tmp_path)
        )
        for df in (invoices_df, delayed_df)
    )
    assert_same_estimates(*predictions, "invoice_id")


def test_forecast_ignores_start_and_end_dates_after_cutoff(spark, odd_dir):
    billing = Billing.read(spark, odd_dir)
    cutoff = date(2024, 11, 30)
    subscriptions_df = billing["fct_subscription"]
    point_in_time_df = subscriptions_df.where(F.col("start_date") <= cutoff).withColumn(
        "end_date", F.when(F.col("end_date") <= cutoff, F.col("end_date"))
    )
    forecasts = (
        forecast.forecast_country_mrr(df, billing["dim_account"], cutoff)
        for df in (subscriptions_df, point_in_time_df)
    )
    assert_same_estimates(*forecasts, "country_code", "month_start")


def test_flags_injected_anomalies_but_not_recurring_discount(spark, tmp_path):
    account_ids = [str(number) for number in range(30)]
    subscriptions = [
        subscription(account_id, account_id, 100, "2024-01-01")
        for account_id in account_ids
    ]
    subscriptions += [
        subscription(None, account_id, 90000 if account_id == "3" else 10, "2024-06-01")
        for account_id in account_ids
    ]
    amount_overrides = {("0", 5): 10000, ("1", 7): 10} | {
        ("2", month): 70 for month in range(1, 13)
    }
    invoices = [
        invoice(
            f"{a}-{m}",
            date(2024, m, 1),
            account_id=a,
            subscription_id=a,
            amount=amount_overrides.get((a, m), 100),
        )
        for a in account_ids
        for m in range(1, 13)
    ]
    source_dir = write_sources(
        tmp_path, raw_subscriptions=subscriptions, raw_invoices=invoices
    )
    anomalies = collect_sorted_rows(
        jobs.billing_anomaly_scores(spark, source_dir),
        "rank",
        "kind",
        "account_id",
        "event_date",
    )
    assert [rank for rank, *_ in anomalies] == [1, 2, 3] and anomalies[0][2] == "0"
    assert {row[1:] for row in anomalies} == {
        ("invoice", "0", date(2024, 5, 1)),
        ("invoice", "1", date(2024, 7, 1)),
        ("mrr_jump", "3", date(2024, 6, 1)),
    }


def test_anomalies_with_missing_exchange_rate_or_duplicate_rows_are_reported_once(
    spark, tmp_path
):
    non_usd_prices = {"0": ("EUR", 50), "1": ("CAD", 140), "2": ("JPY", 15000)}
    anomaly_multipliers = {("0", 5): 100, ("1", 6): 10, ("2", 7): 10, ("3", 8): 3}
    prices_by_account = {
        str(number): non_usd_prices.get(str(number), ("USD", 100))
        for number in range(30)
    }
    invoices = [
        invoice(
            f"{a}-{m}",
            date(2024, m, 1),
            account_id=a,
            subscription_id=a,
            currency=currency,
        )
        | {"amount": amount * anomaly_multipliers.get((a, m), 1)}
        for a, (currency, amount) in prices_by_account.items()
        for m in range(1, 13)
    ]
    tables = {
        "raw_subscriptions": [
            subscription(account_id, account_id, 100, "2024-01-01")
            for account_id in prices_by_account
        ],
        "raw_exchange_rates": [
            {"rate_date": "2024-01-01", "currency": "EUR", "rate_to_usd": 2}
        ],
    }
    anomalous_invoice = next(row for row in invoices if row["invoice_id"] == "3-8")
    duplicates = [anomalous_invoice, anomalous_invoice | {"status": "failed"}]
    without_duplicates, with_duplicates = (
        collect_sorted_rows(
            jobs.billing_anomaly_scores(
                spark, write_sources(tmp_path / name, raw_invoices=rows, **tables)
            )
        )
        for name, rows in (("plain", invoices), ("repeated", invoices + duplicates))
    )
    assert without_duplicates == with_duplicates
    assert sorted((row[3], row[5]) for row in without_duplicates) == [
        ("0-5", "USD"),
        ("1-6", "CAD"),
        ("2-7", "JPY"),
        ("3-8", "USD"),
    ]
