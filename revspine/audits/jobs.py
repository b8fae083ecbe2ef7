"""Audit jobs. ``source_dir`` is a built warehouse or a directory of raw tables.

The two jobs that count source invoice rows require the raw tables, because duplicate exchange rates
fan out invoice rows in the gold layer.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.audits import invoices, subscriptions
from revspine.defaults import AS_OF
from revspine.models.billing import Billing
from revspine.models.warehouse import load_gold_tables


def overlapping_subscriptions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find accounts whose MRR has included multiple concurrent subscriptions."""
    return subscriptions.find_overlapping_subscriptions(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def subscription_end_state_audit(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count subscriptions by end state, including future, pre-start and first-month end dates."""
    return subscriptions.summarize_end_states(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def active_definition_gap(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile MRR based on the active flag with month-end MRR for the reporting month."""
    return subscriptions.compare_active_definitions(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def account_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts whose status is inconsistent with their subscriptions."""
    billing = load_gold_tables(spark, source_dir)
    return subscriptions.find_status_mismatches(
        billing["dim_account"], billing["fct_subscription"]
    )


def fx_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List date ranges with no valid exchange rate and count the affected invoices."""
    billing = Billing.read(spark, source_dir)
    return invoices.find_rate_gaps(
        billing["stg_raw_invoices"], billing["stg_raw_exchange_rates"]
    )


def double_billed_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find charges that were invoiced more than once, and the refunds due."""
    return invoices.find_duplicate_charges(
        load_gold_tables(spark, source_dir).invoice_records()
    )


def invoices_outside_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find invoices sent to the wrong account or dated outside their subscription's period."""
    billing = Billing.read(spark, source_dir)
    return invoices.find_invoices_outside_subscription(
        billing["stg_raw_invoices"], billing["fct_subscription"]
    )


def unbilled_subscription_periods(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find revenue leakage from billing dates for which no invoice was issued."""
    billing = load_gold_tables(spark, source_dir)
    return invoices.find_unbilled_periods(
        billing["fct_subscription"], billing.invoice_records(), as_of
    )


def invoice_audit_sample(
    spark: SparkSession, source_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of up to 25 invoices per month and status."""
    return invoices.stratified_sample(
        load_gold_tables(spark, source_dir).invoice_records(), seed=seed
    )
