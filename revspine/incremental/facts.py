"""Record-level fact tables maintained from a CDC feed of inserts, updates and deletes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.incremental.inbox import Inbox
from revspine.incremental.loads import (
    CHANGE_ORDER,
    INITIAL_LOAD_LABEL,
    with_null_change_order,
)
from revspine.models import bronze, gold, silver
from revspine.sinks.keyed import KeyedTable

_CDC_COLUMNS = (*CHANGE_ORDER, "is_deleted")


class MergedFact:
    """A fact table in which the latest change for a key replaces all rows with that key.

    Each changed row stores the ordering columns of its change, and deletes are kept as
    tombstones, so stale or redelivered changes have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        to_fact: Callable[[DataFrame], DataFrame],
    ):
        self.key = key
        self.table = KeyedTable(spark, path, key, order_by=["change_id"])
        self._to_fact = to_fact

    def initialize(self, raw: DataFrame) -> None:
        """Create the fact table from a raw snapshot if it does not exist."""
        if not self.table.exists():
            self.table.replace(
                self._to_fact(
                    with_null_change_order(raw).withColumn("is_deleted", F.lit(False))
                ),
                INITIAL_LOAD_LABEL,
            )

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert one batch of raw changes."""
        latest = get_latest_changes(changes, self.key)
        if self.table.position() != INITIAL_LOAD_LABEL:
            latest = self._not_outdated(
                latest, earliest=changes.agg(F.min("changed_at")).scalar()
            )
        self.table.upsert(self._to_fact(latest), label)

    def catch_up(self, inbox: Inbox) -> None:
        """Merge all pending batches in arrival order."""
        for batch in inbox.loads_after(self.table.position()):
            self.merge(batch.changes, batch.label)

    def read(self) -> DataFrame:
        """Return the current fact rows, excluding tombstones."""
        return _drop_tombstones(self.table.read())

    def changes_since(self, version: int) -> DataFrame:
        """Return the fact rows added (``sign`` 1) and removed (-1) after the given table version."""
        return _drop_tombstones(self.table.changes_since(version))

    def _not_outdated(self, latest: DataFrame, earliest: Column) -> DataFrame:
        """Drop stale or already applied changes.

        Only rows changed at or after ``earliest`` can supersede the batch, so only those are joined.
        """
        applied = (
            self.table.read_with_replaced()
            .filter(F.isnotnull("change_id") & (F.col("changed_at") >= earliest))
            .select(
                F.col(self.key).alias("applied_key"),
                F.struct(*CHANGE_ORDER).alias("applied"),
            )
        )
        is_stale = (F.col(self.key) == F.col("applied_key")) & (
            F.struct(*CHANGE_ORDER) <= F.col("applied")
        )
        return latest.join(applied, is_stale, "left_anti")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, using partial aggregation before the shuffle."""
    payload_cols = [
        name
        for name in changes.columns
        if name not in (*CHANGE_ORDER, key, "loaded_at")
    ]
    latest = F.max(F.struct(*CHANGE_ORDER, *payload_cols))
    return changes.groupBy(key).agg(latest.alias("change")).select(key, "change.*")


def priced_changes(changes: DataFrame) -> DataFrame:
    """Transform raw subscription changes into subscription fact rows, preserving the CDC columns."""
    priced = silver.PRICED_SUBSCRIPTIONS.over(
        bronze.SUBSCRIPTIONS.over(changes, keep=_CDC_COLUMNS), keep=_CDC_COLUMNS
    )
    return gold.FCT_SUBSCRIPTION.over(priced, keep=_CDC_COLUMNS)


def open_subscription_fact(spark: SparkSession, path: str) -> MergedFact:
    """Open the subscription fact table at ``path``."""
    return MergedFact(spark, path, "subscription_id", priced_changes)


def open_invoice_fact(spark: SparkSession, path: str, rates: DataFrame) -> MergedFact:
    """Open the invoice fact table at ``path``, using the bronze exchange ``rates`` for USD conversion."""

    def to_fact(raw: DataFrame) -> DataFrame:
        converted = silver.USD_INVOICES.over(
            bronze.INVOICES.over(raw, keep=_CDC_COLUMNS), rates, keep=_CDC_COLUMNS
        )
        return gold.FCT_INVOICE.over(converted, keep=_CDC_COLUMNS)

    return MergedFact(spark, path, "invoice_id", to_fact)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted")).drop(*_CDC_COLUMNS)
