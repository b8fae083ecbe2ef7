"""Data quality jobs over a directory of raw tables.

The check suites report every check and log a warning for each failure; with ``strict`` they
raise :class:`~revspine.quality.runner.DataQualityError` after the report is written. The MRR fact
checks also accept a warehouse as ``source_dir``, in which case they read its stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.defaults import AS_OF
from revspine.models.billing import Billing
from revspine.models.warehouse import Warehouse, load_gold_tables
from revspine.quality import findings, gates, suites
from revspine.quality.checks import MovementConsistency
from revspine.quality.mrr import count_history_mismatches, reconcile_mrr
from revspine.quality.runner import run_suite
from revspine.sinks.tables import SnapshotTable
from revspine.workspace import job_folder


def staging_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the bronze layer checks to catch a bad load."""
    results = SnapshotTable(spark, job_folder(spark, output_dir, "checks/bronze"))
    return run_suite(
        Billing.read(spark, source_dir), suites.BRONZE_CHECKS, results, strict
    )


def silver_record_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the checks on the silver accounts, subscriptions and invoices."""
    results = SnapshotTable(
        spark, job_folder(spark, output_dir, "checks/silver_records")
    )
    return run_suite(
        Billing.read(spark, source_dir), suites.SILVER_RECORD_CHECKS, results, strict
    )


def silver_monthly_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the checks on the silver calendar, scaffold, snapshot and movement models."""
    results = SnapshotTable(
        spark, job_folder(spark, output_dir, "checks/silver_monthly")
    )
    return run_suite(
        Billing.read(spark, source_dir, as_of),
        suites.SILVER_MONTHLY_CHECKS,
        results,
        strict,
    )


def mart_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish the four gold tables and run their checks on the written data."""
    warehouse = Warehouse.at(spark, output_dir)
    gold = warehouse.publish_gold(Billing.read(spark, source_dir, as_of))
    return run_suite(
        gold,
        suites.gold_checks(as_of),
        SnapshotTable(spark, f"{warehouse.root}/checks/gold"),
        strict,
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source rows with a null in a required column."""
    return findings.find_missing_values(Billing.read(spark, source_dir))


def check_unique_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate account, subscription and invoice ids, distinguishing exact duplicates from conflicts."""
    return findings.find_duplicate_ids(Billing.read(spark, source_dir))


def check_unique_rate_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates with multiple rates for a currency, and how many invoice rows fan out as a result."""
    billing = Billing.read(spark, source_dir)
    return findings.find_duplicate_rate_days(
        billing["stg_raw_exchange_rates"], billing["stg_raw_invoices"]
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the statuses, plans and intervals outside the accepted values."""
    return findings.find_unaccepted_values(Billing.read(spark, source_dir))


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the prices, amounts and rates that are zero or negative."""
    return findings.find_out_of_range_values(Billing.read(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the referenced account and subscription ids that are missing from their parent tables."""
    return findings.find_orphan_keys(Billing.read(spark, source_dir))


def check_missing_fx_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the foreign-currency invoices with no exchange rate for their invoice date."""
    invoices = Billing.read(spark, source_dir)["int_invoice_usd"]
    return invoices.filter("is_missing_fx_rate").select(
        "invoice_id", "account_id", "currency", "invoice_date", "amount"
    )


def check_mrr_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the current month's MRR between the account-month fact and the subscription fact."""
    gold = load_gold_tables(spark, source_dir, as_of, since=as_of)
    return reconcile_mrr(
        gold["fct_account_monthly_mrr"], gold["fct_subscription"], as_of
    )


def check_movement_consistency(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the account-months whose movement category is inconsistent with their MRR."""
    gold = load_gold_tables(spark, source_dir, as_of)
    return (
        MovementConsistency()
        .violations(gold["fct_account_monthly_mrr"])
        .drop("month_end", "mrr_change")
    )


def check_movement_history(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count, per month, the account-months that are inconsistent with the account's history."""
    return count_history_mismatches(
        load_gold_tables(spark, source_dir, as_of)["fct_account_monthly_mrr"]
    )


def validated_subscription_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the subscriptions into clean and quarantine tables and return all rows with their verdicts."""
    billing = Billing.read(spark, source_dir)
    load = gates.ValidatedLoad(
        SnapshotTable(spark, job_folder(spark, output_dir, "validated/subscriptions"))
    )
    validated_df = load.replace(
        gates.validate_subscriptions(
            billing["raw_subscriptions"], billing["raw_accounts"]
        )
    )
    return validated_df.select(
        "subscription_id", "account_id", "plan_price", "copies", "verdict"
    )


def validated_invoice_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the invoices into clean and quarantine tables and return the quarantined rows."""
    billing = Billing.read(spark, source_dir)
    load = gates.ValidatedLoad(
        SnapshotTable(spark, job_folder(spark, output_dir, "validated/invoices"))
    )
    load.replace(
        gates.validate_invoices(
            billing["raw_invoices"],
            billing["raw_accounts"],
            billing["raw_subscriptions"],
            billing["stg_raw_exchange_rates"],
        )
    )
    return load.quarantine().select(
        "invoice_id", "account_id", "amount", "copies", F.col("verdict").alias("reason")
    )
