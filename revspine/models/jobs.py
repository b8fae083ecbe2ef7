"""Jobs that compute individual bronze and silver models directly from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF
from revspine.models.billing import Billing


def stg_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all account rows with standardized column names and case-normalized country and status."""
    return Billing.read(spark, source_dir)["stg_raw_accounts"]


def stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all subscription rows with lowercase plan name and interval, and the price cast to decimal."""
    return Billing.read(spark, source_dir)["stg_raw_subscriptions"]


def stg_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all invoice rows with case-normalized currency and status, and the amount cast to decimal."""
    return Billing.read(spark, source_dir)["stg_raw_invoices"]


def subscription_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all subscription rows with their MRR and active flag, without publishing anything."""
    return Billing.read(spark, source_dir)["int_subscription_priced"]


def invoice_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert all invoice rows to USD at the invoice date's exchange rate, and flag missing rates."""
    return Billing.read(spark, source_dir)["int_invoice_usd"]


def month_spine(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List the months from the first subscription start through the current month."""
    return Billing.read(spark, source_dir, as_of)["int_date_spine"]


def account_months(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List every month for every account that has a subscription, as a spine for time series."""
    return Billing.read(spark, source_dir, as_of)["int_account_months"]


def account_monthly_mrr(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's MRR and active subscription count at every month end, including zeros."""
    return Billing.read(spark, source_dir, as_of)["int_account_monthly_mrr"]


def mrr_movement(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Classify each account's month-over-month MRR change, without publishing anything."""
    return Billing.read(spark, source_dir, as_of)["int_mrr_movement"]
