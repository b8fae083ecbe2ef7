"""Incremental jobs. Each resumes where it left off when rerun with the same ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF, FEEDS_AS_OF, LOAD_COUNT
from revspine.incremental.facts import open_invoice_fact, open_subscription_fact
from revspine.incremental.history import AccountHistory
from revspine.incremental.inbox import Inbox
from revspine.incremental.monthly import MonthlyFact, find_restatements
from revspine.models.billing import Billing
from revspine.workspace import job_folder


def merge_subscription_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_count: int = LOAD_COUNT,
) -> DataFrame:
    """Initialize the subscription fact table and merge subsequent inserts, updates and deletes."""
    folder = job_folder(spark, output_dir, "merged/fct_subscription")
    fact = open_subscription_fact(spark, folder)
    fact.initialize(Billing.read(spark, source_dir)["raw_subscriptions"])
    fact.catch_up(
        Inbox(spark, folder, "subscription_changes").receive(source_dir, load_count)
    )
    return fact.read()


def merge_invoice_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_count: int = LOAD_COUNT,
) -> DataFrame:
    """Initialize the invoice fact table and merge changes as invoices are issued, paid, corrected or deleted."""
    billing = Billing.read(spark, source_dir)
    folder = job_folder(spark, output_dir, "merged/fct_invoice")
    fact = open_invoice_fact(spark, folder, billing["stg_raw_exchange_rates"])
    fact.initialize(billing["raw_invoices"])
    fact.catch_up(
        Inbox(spark, folder, "invoice_changes").receive(source_dir, load_count)
    )
    return fact.read()


def account_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_count: int = LOAD_COUNT,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each account's country and status for point-in-time reporting."""
    folder = job_folder(spark, output_dir, "merged/account_history")
    history = AccountHistory(spark, folder)
    history.initialize(Billing.read(spark, source_dir)["stg_raw_accounts"])
    history.catch_up(
        Inbox(spark, folder, "account_changes").receive(source_dir, load_count)
    )
    return history.read()


def refresh_account_monthly_mrr(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = FEEDS_AS_OF,
    extracted_on: date = AS_OF,
    load_count: int = 1,
) -> DataFrame:
    """Build the account-month fact table as of ``extracted_on``, then incrementally refresh it to ``as_of``."""
    billing = Billing.read(spark, source_dir)
    folder = job_folder(spark, output_dir, "refreshed")
    subscriptions = open_subscription_fact(spark, f"{folder}/fct_subscription")
    subscriptions.initialize(billing["raw_subscriptions"])
    fact = MonthlyFact(spark, f"{folder}/fct_account_monthly_mrr", subscriptions)
    if not fact.table.exists():
        fact.refresh(extracted_on)
    subscriptions.catch_up(
        Inbox(spark, folder, "subscription_changes").receive(source_dir, load_count)
    )
    fact.refresh(as_of)
    return fact.read().drop("month_end", "mrr_change")


def mrr_restatements(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the month-end MRR figures reported by ``as_of`` that were restated by later changes."""
    billing = Billing.read(spark, source_dir)
    return find_restatements(
        billing["fct_subscription"], billing["subscription_changes"], as_of
    )
