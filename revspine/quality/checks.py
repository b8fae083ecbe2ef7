"""Data quality check types. Each can list its violations in any DataFrame with the required columns."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.nulls import all_not_null
from revspine.models.model import Relations
from revspine.operators.frames import union_all
from revspine.quality.mrr import has_category_mismatch, reconcile_mrr


class Check(ABC):
    """A data quality check on one relation. ``column`` is ``None`` for multi-column checks."""

    name: str
    column: str | None = None

    @abstractmethod
    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        """Return the violations in ``df``. ``relations`` is required for checks that reference other tables."""


class RowCheck(Check):
    """A check evaluated independently on each row, so multiple checks can share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows. A null result counts as a pass."""

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        return df.filter(self.is_broken())


class KeyCheck(Check):
    """A check on row counts per key, so multiple checks on a column can share one aggregation."""

    # Parent relations in which the keys must also be counted.
    parents: tuple[str, ...] = ()

    @abstractmethod
    def failures(self, relation: str) -> Column:
        """Return each key's failure count in ``relation``, computed from its row counts per relation."""

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        counts = _count_by_key(
            {"row_count": df} | {name: relations[name] for name in self.parents},
            self.column,
        )
        return counts.filter(self.failures("row_count") > 0).select(
            self.column, "row_count"
        )


def _count_by_key(relations: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Count rows per value of ``column``, with one count column named after each relation.

    Counts are partially aggregated before the shuffle and there is no join, so a skewed key
    costs no more than any other.
    """
    tagged = union_all(
        df.select(column, F.lit(index).alias("_relation"))
        for index, df in enumerate(relations.values())
    )
    relation_index = F.col("_relation")
    counts = (
        F.count_if(relation_index == index).alias(name)
        for index, name in enumerate(relations)
    )
    return tagged.groupBy(column).agg(*counts)


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def __init__(self, column: str):
        self.column = column

    def is_broken(self) -> Column:
        return F.isnull(self.column)


class AcceptedRange(RowCheck):
    """Check that the column is greater than ``minimum``, or at least ``minimum`` if ``inclusive``."""

    name = "accepted_range"

    def __init__(
        self, column: str, minimum: int | Decimal = 0, inclusive: bool = False
    ):
        self.column = column
        self.minimum = minimum
        self.inclusive = inclusive

    def is_broken(self) -> Column:
        value = F.col(self.column)
        return value < self.minimum if self.inclusive else value <= self.minimum


class AcceptedValues(RowCheck):
    """Check that the column contains only ``values`` or null. Each distinct invalid value is one failure."""

    name = "accepted_values"

    def __init__(self, column: str, values: Sequence[object]):
        self.column = column
        self.values = values

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        return _count_rows_by(super().violations(df), self.column)


class ConvertedToUsd(RowCheck):
    """Check for missing FX rates: every invoice with an amount and a currency must have a USD amount."""

    name = "missing_fx_rate"
    column = "amount_usd"

    def is_broken(self) -> Column:
        return all_not_null("amount", "currency") & F.isnull(self.column)


class MovementConsistency(RowCheck):
    """Check that an account-month's movement category matches its current and previous MRR."""

    name = "movement_consistency"

    def is_broken(self) -> Column:
        return has_category_mismatch()


class Unique(KeyCheck):
    """Check that the column's non-null values are unique. Each duplicated value is one failure."""

    name = "unique"

    def __init__(self, column: str):
        self.column = column

    def failures(self, relation: str) -> Column:
        return F.when(all_not_null(self.column) & (F.col(relation) > 1), 1)


class Relationship(KeyCheck):
    """Check referential integrity: every non-null key must exist in the same column of ``parent``.

    Violations are the orphan keys, and each row that references one is a failure.
    """

    name = "relationships"

    def __init__(self, column: str, parent: str):
        self.column = column
        self.parents = (parent,)

    def failures(self, relation: str) -> Column:
        return F.when(
            all_not_null(self.column) & (F.col(self.parents[0]) == 0), F.col(relation)
        )


class UniqueCombination(Check):
    """Check that the columns form a unique composite key, treating nulls as equal."""

    name = "unique_combination"

    def __init__(self, *columns: str):
        self.columns = columns

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        return _count_rows_by(df, *self.columns).filter(F.col("row_count") > 1)


class MonthlyGrain(UniqueCombination):
    """A uniqueness check on a key and a date, optimized for tables with a row for every month.

    Monthly counts are pivoted into one row per key and year, cutting the number of groups by a factor of twelve.
    """

    def __init__(self, key: str, day: str):
        super().__init__(key, day)

    def by_year(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute monthly ``counts``, the duplicated month count (``repeats``) and ``aggregates`` per key and year.

        The year is represented by the same day in January, so different days of the month stay in separate groups.
        """
        key, date_col = self.columns
        count_exprs = [f"count_if(month = {month})" for month in range(12)]
        return (
            df.withColumn("month", F.expr(f"coalesce(month({date_col}) - 1, 0)"))
            .groupBy(
                key,
                F.expr(f"make_date(year({date_col}), 1, day({date_col}))").alias(
                    "january"
                ),
            )
            .agg(
                F.expr(f"array({', '.join(count_exprs)})").alias("counts"),
                F.expr(
                    " + ".join(f"int({count_expr} > 1)" for count_expr in count_exprs)
                ).alias("repeats"),
                *aggregates,
            )
        )

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        key, date_col = self.columns
        return (
            self.by_year(df)
            .filter("repeats > 0")
            .selectExpr(key, "january", "posexplode(counts) AS (month, row_count)")
            .filter("row_count > 1")
            .selectExpr(key, f"add_months(january, month) AS {date_col}", "row_count")
        )


class Reconciliation(Check):
    """Check that the current month's total MRR in the account-month fact matches the subscription fact."""

    name = "reconciliation"

    def __init__(self, as_of: date):
        self.as_of = as_of

    def violations(
        self, df: DataFrame, relations: Relations | None = None
    ) -> DataFrame:
        comparison = reconcile_mrr(df, relations["fct_subscription"], self.as_of)
        return comparison.filter("variant = 'declared' AND NOT passed")


def _count_rows_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))
