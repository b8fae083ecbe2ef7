"""ML jobs. Fitted models are saved under ``<output_dir>/models`` and reloaded from there for scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF
from revspine.functions.dates import last_closed_month, month_end
from revspine.models.billing import Billing
from revspine.prediction import anomalies, churn, forecast, payments, segments
from revspine.workspace import job_folder


def churn_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict which accounts churn within three months, using the last three closed months as the test period."""
    billing = Billing.read(spark, source_dir)
    cutoff = month_end(last_closed_month(as_of), -churn.HORIZON_MONTHS)
    model_dir = job_folder(spark, output_dir, "models/churn_risk")
    return churn.predict_churn_risk(
        billing["fct_subscription"], billing["stg_raw_invoices"], cutoff, model_dir
    )


def invoice_failure_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict invoice failures, training on prior years and testing on the current year."""
    billing = Billing.read(spark, source_dir)
    model_dir = job_folder(spark, output_dir, "models/invoice_failure")
    year_start = date(as_of.year, 1, 1)
    return payments.predict_failure_risk(
        billing["stg_raw_invoices"], billing["fct_subscription"], year_start, model_dir
    )


def days_to_pay_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict invoice payment delays, using the first quarter of the current year as the test period."""
    billing = Billing.read(spark, source_dir)
    model_dir = job_folder(spark, output_dir, "models/days_to_pay")
    year_start = date(as_of.year, 1, 1)
    return payments.predict_payment_delay(
        billing["stg_raw_invoices"], billing["fct_subscription"], year_start, model_dir
    )


def mrr_forecast(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast MRR per country for the last six closed months from the preceding history."""
    billing = Billing.read(spark, source_dir)
    origin = month_end(last_closed_month(as_of), -forecast.HORIZON_MONTHS)
    return forecast.forecast_country_mrr(
        billing["fct_subscription"], billing["dim_account"], origin
    )


def account_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cluster the paying accounts into five segments by size, tenure and payment reliability."""
    billing = Billing.read(spark, source_dir)
    model_dir = job_folder(spark, output_dir, "models/account_segments")
    return segments.segment_accounts(
        billing["fct_subscription"], billing["stg_raw_invoices"], as_of, model_dir
    )


def billing_anomaly_scores(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    threshold: float = anomalies.REVIEW_THRESHOLD,
) -> DataFrame:
    """Rank the invoices and MRR changes that are outliers relative to their account's billing baseline."""
    billing = Billing.read(spark, source_dir, as_of)
    inputs = (
        billing[name]
        for name in ("stg_raw_invoices", "stg_raw_exchange_rates", "fct_subscription")
    )
    return anomalies.build_review_queue(*inputs, billing.mrr_steps(), threshold)
