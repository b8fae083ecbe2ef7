"""Quality gates that quarantine invalid rows on load, whereas the check suites would only warn.

Exact duplicates are collapsed into one row. Each remaining row gets the verdict of the first matching rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import (
    BASE_CURRENCY,
    INVOICE_STATUSES,
    PLAN_INTERVALS,
    PLAN_NAMES,
)
from revspine.operators.duplicates import deduplicate_with_counts
from revspine.operators.joins import skew_join
from revspine.quality.checks import Relationship
from revspine.sinks.tables import SnapshotTable
from revspine.workspace import materialize

ACCEPTED = "accepted"

_REQUIRED_INVOICE_COLUMNS = (
    "invoice_id",
    "account_id",
    "subscription_id",
    "currency",
    "status",
    "invoice_date",
)


class ValidatedLoad:
    """The clean and quarantine tables of a load.

    They are the ``outcome=clean`` and ``outcome=quarantine`` partitions of one snapshot, so a
    single pass writes both and a rerun replaces both atomically.
    """

    def __init__(self, storage: SnapshotTable):
        self.storage = storage

    def replace(self, validated_df: DataFrame) -> DataFrame:
        """Overwrite both partitions, routing rows by ``verdict``, and return all stored rows."""
        outcome = F.when(F.col("verdict") == ACCEPTED, "clean").otherwise("quarantine")
        return self.storage.replace(
            validated_df.withColumn("outcome", outcome), partition_by="outcome"
        )

    def clean(self) -> DataFrame:
        """Return the deduplicated accepted rows with the raw table's columns."""
        return (
            self.storage.read()
            .filter(F.col("outcome") == "clean")
            .drop("outcome", "verdict", "copies")
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected rows with their ``copies`` and ``verdict``."""
        return (
            self.storage.read().filter(F.col("outcome") == "quarantine").drop("outcome")
        )


def validate_subscriptions(
    raw_subscriptions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate and validate raw subscriptions, adding ``copies`` and ``verdict``."""
    df = deduplicate_with_counts(raw_subscriptions, "subscription_id")
    df = skew_join(
        df,
        _find_orphan_ids(raw_subscriptions, accounts, "account_id", "no_account"),
        ["account_id"],
    )
    verdict = _first_matching_verdict(
        missing_id=F.col("subscription_id").isNull(),
        conflicting_id=F.col("is_conflicting"),
        bad_account=F.col("account_id").isNull() | F.col("no_account"),
        bad_plan=~F.lower("plan_name").isin(*PLAN_NAMES),
        bad_interval=F.col("plan_interval").isNull()
        | ~F.lower("plan_interval").isin(*PLAN_INTERVALS),
        bad_price=F.col("plan_price").isNull() | (F.col("plan_price") <= 0),
        missing_start=F.col("start_date").isNull(),
    )
    return df.select(*raw_subscriptions.columns, "copies", verdict.alias("verdict"))


def validate_invoices(
    raw_invoices: DataFrame,
    accounts: DataFrame,
    subscriptions: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Deduplicate and validate raw invoices, adding ``copies`` and ``verdict``. ``rates`` is the bronze view."""
    rate_dates = (
        rates.filter(F.col("rate_to_usd") > 0)
        .select(
            F.col("currency").alias("currency_code"),
            F.col("rate_date").alias("invoice_date"),
        )
        .distinct()
        .withColumn("has_rate", F.lit(True))
    )
    orphan_account_ids = _find_orphan_ids(
        raw_invoices, accounts, "account_id", "no_account"
    )
    orphan_subscription_ids = _find_orphan_ids(
        raw_invoices, subscriptions, "subscription_id", "no_subscription"
    )

    df = deduplicate_with_counts(raw_invoices, "invoice_id").withColumn(
        "currency_code", F.upper("currency")
    )
    df = skew_join(df, orphan_account_ids, ["account_id"])
    df = skew_join(df, orphan_subscription_ids, ["subscription_id"])
    df = skew_join(df, rate_dates, ["currency_code", "invoice_date"])
    verdict = _first_matching_verdict(
        missing_value=~all_not_null(*_REQUIRED_INVOICE_COLUMNS),
        conflicting_id=F.col("is_conflicting"),
        unknown_account=F.col("no_account"),
        unknown_subscription=F.col("no_subscription"),
        bad_status=~F.lower("status").isin(*INVOICE_STATUSES),
        bad_amount=F.col("amount") <= 0,
        no_rate=(F.col("currency_code") != BASE_CURRENCY) & F.col("has_rate").isNull(),
    )
    return df.select(*raw_invoices.columns, "copies", verdict.alias("verdict"))


def _find_orphan_ids(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return ids missing from ``parent_df``: usually few enough to broadcast, avoiding a shuffle of the wide rows."""
    orphans = Relationship(key, "parents").violations(df, {"parents": parent_df})
    return materialize(orphans.select(key), "orphans").withColumn(flag_col, F.lit(True))


def _first_matching_verdict(**rules: Column) -> Column:
    return F.coalesce(
        *(F.when(condition, verdict) for verdict, condition in rules.items()),
        F.lit(ACCEPTED)
    )
