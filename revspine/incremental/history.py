"""A versioned history of each account's country and status (slowly changing dimension, type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.functions.dates import to_epoch_hour, timestamp_ntz_literal
from revspine.functions.nulls import all_not_null
from revspine.incremental.inbox import Inbox
from revspine.incremental.loads import (
    CHANGE_ORDER,
    INITIAL_LOAD_LABEL,
    with_null_change_order,
)
from revspine.incremental.log import EventLog
from revspine.models import bronze
from revspine.operators.running import with_lag, with_running_aggregates
from revspine.sinks.keyed import KeyedTable

TRACKED_COLUMNS = ("country_code", "account_status")


class AccountHistory:
    """The SCD Type 2 account table and its underlying change log.

    The log retains no-op changes, because a late-arriving earlier change can turn them into
    state transitions. Each batch rewrites versions only for the accounts it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/versions", "account_id")
        self._log = EventLog(spark, f"{folder}/changes", "account_id")

    def initialize(self, accounts: DataFrame) -> None:
        """Write each bronze account's initial version with a null ``valid_from``, unless the table exists."""
        if self.table.exists():
            return
        by_account = accounts.filter(all_not_null("account_id")).groupBy("account_id")
        self._log.append(
            with_null_change_order(
                by_account.agg(F.min(F.struct(*TRACKED_COLUMNS)).alias("state"))
            ),
            INITIAL_LOAD_LABEL,
        )
        initial_versions = self._log.appended(INITIAL_LOAD_LABEL).selectExpr(
            "account_id",
            "1 AS version",
            "state.*",
            "changed_at AS valid_from",
            "changed_at AS valid_to",
        )
        self.table.replace(initial_versions, INITIAL_LOAD_LABEL)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply one batch of raw account changes. A late-arriving delete can leave an account with no versions."""
        staged = bronze.ACCOUNTS.over(changes, keep=(*CHANGE_ORDER, "is_deleted"))
        state = F.when(~F.col("is_deleted"), F.struct(*TRACKED_COLUMNS)).alias("state")
        events = self._log.record(
            staged.select("account_id", state, *CHANGE_ORDER), label
        )
        self.table.amend(
            changes.select("account_id").distinct(), _build_versions(events), label
        )

    def catch_up(self, inbox: Inbox) -> None:
        """Merge all pending batches in arrival order."""
        for batch in inbox.loads_after(self.table.position()):
            self.merge(batch.changes, batch.label)

    def read(self) -> DataFrame:
        """Return all account versions with an ``is_current`` flag."""
        return self.table.read().withColumn("is_current", F.isnull("valid_to"))

    def at(self, as_of: datetime) -> DataFrame:
        """Return the version of each account that was valid at ``as_of``."""
        as_of_ts = timestamp_ntz_literal(as_of)
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
        return self.read().filter(
            has_started & (F.col("is_current") | (F.col("valid_to") > as_of_ts))
        )


def _build_versions(events: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions from change events. A null ``state`` marks a delete."""
    keys = ["account_id"]
    order_by = ["changed_at"]
    bucket = to_epoch_hour("changed_at")
    deduplicated = events.groupBy(*keys, *order_by).agg(
        F.max(F.struct("change_id", "state"))["state"].alias("state")
    )
    transitions = with_lag(deduplicated, keys, order_by, bucket, ["state"]).filter(
        "NOT state <=> previous.state"
    )
    transitions = transitions.withColumn("opens", all_not_null("state").cast("int"))
    numbered = with_running_aggregates(
        transitions, keys, order_by, bucket, sums={"opened": "opens"}
    )

    # Each transition closes the previous version, if any, and opens a new one unless it is a delete.
    is_opening = F.col("is_opening")
    version = F.when(is_opening, F.col("opened")).otherwise(
        F.col("opened") - F.col("opens")
    )
    return (
        numbered.withColumn("is_opening", F.explode(F.lit([False, True])))
        .filter(
            F.when(is_opening, all_not_null("state")).otherwise(
                all_not_null("previous.state")
            )
        )
        .groupBy("account_id", version.alias("version"))
        .agg(
            F.max(F.when(is_opening, F.col("state"))).alias("state"),
            F.max(F.when(is_opening, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_opening, F.col("changed_at"))).alias("valid_to"),
        )
        .select("account_id", "version", "state.*", "valid_from", "valid_to")
    )
