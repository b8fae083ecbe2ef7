"""Incremental refresh and restatements of the account-month fact table from subscription changes."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revspine.functions.dates import last_closed_month, month_end, month_start
from revspine.functions.money import ACCOUNT_MRR
from revspine.incremental.facts import MergedFact, get_latest_changes, priced_changes
from revspine.models import monthly
from revspine.operators.frames import union_all
from revspine.operators.intervals import explode_months, sum_over_intervals
from revspine.operators.joins import skew_join
from revspine.sinks.keyed import KeyedTable
from revspine.workspace import materialize

_MRR_CHANGE = DecimalType(28, 10)


class _Coverage(NamedTuple):
    """The subscription table version and month range covered by a version of the account-month table.

    The range is empty (``first`` is after ``last``) if no subscription has started yet.
    """

    subscriptions_write: int
    first: date
    last: date

    @classmethod
    def from_label(cls, label: str) -> "_Coverage":
        source_version, first_month, last_month = label.split("_")
        return cls(
            int(source_version),
            date.fromisoformat(first_month),
            date.fromisoformat(last_month),
        )

    @property
    def label(self) -> str:
        return "_".join(map(str, self))

    @property
    def is_empty(self) -> bool:
        return self.first > self.last


class MonthlyFact:
    """The account-month fact table derived from a subscription fact table.

    Each version is labelled with its coverage, so an interrupted refresh processes the
    same changes when it is retried.
    """

    def __init__(self, spark: SparkSession, path: str, subscriptions: MergedFact):
        self.table = KeyedTable(spark, path, "account_id", order_by=["month_start"])
        self._subscriptions = subscriptions

    def refresh(self, as_of: date) -> None:
        """Refresh the table through ``as_of``, recomputing only accounts whose MRR may have changed.

        These are the old and new owners of changed subscriptions, and accounts with a subscription
        starting or ending in a new month. Other accounts keep their rows and have the new months appended.
        """
        source_version = self._subscriptions.table.latest().number
        last_month = month_start(as_of)
        current = (
            _Coverage.from_label(self.table.position()) if self.table.exists() else None
        )
        if current and current.last > last_month:
            raise ValueError(
                f"The stored fact already reaches {current.last:%Y-%m}, which is after {as_of}."
            )
        if current and (current.subscriptions_write, current.last) == (
            source_version,
            last_month,
        ):
            return

        subscriptions = self._subscriptions.read()
        earliest_start = subscriptions.agg(
            F.least(F.min("start_date"), F.lit(month_start(as_of, 1)))
        ).first()[0]
        target = _Coverage(source_version, month_start(earliest_start), last_month)
        if current is None or current.is_empty or target.is_empty:
            self.table.replace(
                _build_account_months(subscriptions, target), target.label
            )
        else:
            self._update(subscriptions, current, target)

    def read(self) -> DataFrame:
        """Return the current fact rows."""
        return self.table.read()

    def _update(
        self, subscriptions: DataFrame, current: _Coverage, target: _Coverage
    ) -> None:
        new_range = (month_start(current.last, 1), month_end(target.last))
        scheduled = subscriptions.filter(
            F.col("start_date").between(*new_range)
            | F.col("end_date").between(*new_range)
        )
        changed = self._subscriptions.changes_since(current.subscriptions_write)
        affected_ids = materialize(
            union_all([changed, scheduled]).select("account_id").distinct(),
            "touched-accounts",
        )

        affected_subscriptions = skew_join(
            subscriptions, affected_ids, ["account_id"], "left_semi", match_nulls=True
        )
        unaffected = self.table.read(without=affected_ids)
        added = _build_account_months(
            materialize(affected_subscriptions, "touched-subscriptions"), target
        )
        added = added.unionByName(_pad_to_calendar(unaffected, current, target))
        if target.first > current.first:
            # The earliest subscription start moved later, so drop the leading months for every account.
            self.table.replace(
                unaffected.unionByName(added).filter(
                    F.col("month_start") >= target.first
                ),
                target.label,
            )
        else:
            self.table.amend(affected_ids, added, target.label)


def find_restatements(
    subscriptions: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Return the account-months closed by ``as_of`` whose MRR differs after applying ``changes``."""
    latest = get_latest_changes(changes, "subscription_id")
    upserts = priced_changes(latest.filter("NOT is_deleted"))
    changed_ids = (
        changes.select("subscription_id")
        .distinct()
        .withColumn("is_replaced", F.lit(True))
    )
    mrr = F.col("mrr_amount")
    reported = skew_join(subscriptions, changed_ids, ["subscription_id"]).withColumns(
        {"reported": mrr, "difference": F.when(F.col("is_replaced"), -mrr)}
    )
    intervals = monthly.get_month_intervals(
        union_all([reported, upserts.withColumn("difference", mrr)])
    )
    totals = sum_over_intervals(
        intervals,
        ["account_id"],
        reported=F.col("reported"),
        difference=F.col("difference"),
    )
    return explode_months(
        totals.filter(F.col("difference") != 0), last_closed_month(as_of)
    ).select(
        "account_id",
        "month_start",
        F.col("reported").cast(ACCOUNT_MRR).alias("reported_mrr"),
        (F.col("reported") + F.col("difference"))
        .cast(ACCOUNT_MRR)
        .alias("restated_mrr"),
        F.col("difference").cast(_MRR_CHANGE),
    )


def _build_account_months(subscriptions: DataFrame, coverage: _Coverage) -> DataFrame:
    """Build account-month rows for the given subscriptions, using the calendar shared by all accounts."""
    first_month = subscriptions.sparkSession.sql(
        "SELECT :first AS month_start", args={"first": coverage.first}
    )
    calendar = first_month.filter(F.col("month_start") <= coverage.last)
    return monthly.MRR_MOVEMENT.over(subscriptions, calendar, as_of=coverage.last)


def _pad_to_calendar(
    fact: DataFrame, current: _Coverage, target: _Coverage
) -> DataFrame:
    """Return each account's missing months, zero-filling MRR before the current range and forward-filling after."""
    last_rows = fact.filter(F.col("month_start") == current.last)
    leading = F.struct(
        F.lit(target.first).alias("valid_from"),
        F.lit(current.first).alias("valid_to"),
        F.lit(0).cast(ACCOUNT_MRR).alias("mrr"),
    )
    trailing = F.struct(
        F.add_months("month_start", 1).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.col("current_mrr").alias("mrr"),
    )
    return explode_months(
        last_rows.select("account_id", F.inline(F.array(leading, trailing))),
        target.last,
    ).select(
        "account_id",
        "month_start",
        F.last_day("month_start").alias("month_end"),
        F.col("mrr").alias("current_mrr"),
        F.col("mrr").alias("previous_mrr"),
        F.lit(0).cast(_MRR_CHANGE).alias("mrr_change"),
        F.when(F.col("mrr") > 0, "retained")
        .otherwise("no_activity")
        .alias("mrr_movement_category"),
    )
