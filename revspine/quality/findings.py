"""Violation reports for the bronze checks: the source rows, ids and values that need fixing."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.money import coalesce_zero
from revspine.functions.vocabulary import BASE_CURRENCY
from revspine.models.model import Relations
from revspine.operators.duplicates import split_duplicate_candidates
from revspine.operators.frames import union_all
from revspine.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
)
from revspine.quality.suites import BRONZE_CHECKS


class _Source(NamedTuple):
    """A raw table, its bronze view, and the view columns that identify a record in reports."""

    table: str
    view: str
    record_id: str
    record_date: str

    def checks(self, check_type: type[Check]) -> list[Check]:
        return [
            check for check in BRONZE_CHECKS[self.view] if isinstance(check, check_type)
        ]

    def locate(self, column_name: Column) -> list[Column]:
        return [
            F.lit(self.table).alias("table_name"),
            column_name.alias("column_name"),
            F.col(self.record_id).alias("record_id"),
            F.col(self.record_date).cast("date").alias("record_date"),
        ]


_ENTITY_SOURCES = (
    _Source("raw_accounts", "stg_raw_accounts", "account_id", "account_created_at"),
    _Source(
        "raw_subscriptions", "stg_raw_subscriptions", "subscription_id", "start_date"
    ),
    _Source("raw_invoices", "stg_raw_invoices", "invoice_id", "invoice_date"),
)
_SOURCES = (
    *_ENTITY_SOURCES,
    _Source("raw_exchange_rates", "stg_raw_exchange_rates", "currency", "rate_date"),
)

# Maps required view columns to their raw table names, where these differ.
_RAW_COLUMN_NAMES = {"invoice_status": "status"}


def find_missing_values(relations: Relations) -> DataFrame:
    """Return one row for each null required column in each source row."""
    dfs = []
    for source in _SOURCES:
        null_columns = [
            F.when(check.is_broken(), _RAW_COLUMN_NAMES.get(check.column, check.column))
            for check in source.checks(NotNull)
        ]
        invalid_df = relations[source.view].filter(
            F.coalesce(*null_columns).isNotNull()
        )
        dfs.append(
            invalid_df.select(
                *source.locate(F.explode(F.array_compact(F.array(*null_columns))))
            )
        )
    return union_all(dfs)


def find_out_of_range_values(relations: Relations) -> DataFrame:
    """Return one row per zero or negative price, amount or rate."""
    return union_all(
        violations.select(
            *source.locate(F.lit(check.column)), F.col(check.column).alias("value")
        )
        for source, check, violations in _iter_violations(relations, AcceptedRange)
    )


def find_unaccepted_values(relations: Relations) -> DataFrame:
    """Return each status, plan or interval outside the accepted values, with its row count."""
    return union_all(
        violations.select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("value"),
            "row_count",
        )
        for _, check, violations in _iter_violations(relations, AcceptedValues)
    )


def find_orphan_keys(relations: Relations) -> DataFrame:
    """Return the referenced account and subscription ids that are missing from their parent tables."""
    return union_all(
        violations.select(
            F.lit(source.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("missing_id"),
            "row_count",
        )
        for source, check, violations in _iter_violations(relations, Relationship)
    )


def find_duplicate_ids(relations: Relations) -> DataFrame:
    """Return one row per duplicated id in the raw tables. A ``version_count`` above 1 means the rows conflict."""
    dfs = []
    for source in _ENTITY_SOURCES:
        df = relations[source.table].filter(F.col(source.record_id).isNotNull())
        _, candidates = split_duplicate_candidates(df, [source.record_id])
        dfs.append(
            candidates.groupBy(*df.columns)
            .count()
            .groupBy(
                F.lit(source.table).alias("table_name"),
                F.col(source.record_id).alias("record_id"),
            )
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
            .filter(F.col("row_count") > 1)
        )
    return union_all(dfs)


def find_duplicate_rate_days(rates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return currency-date pairs with multiple rates, and how many invoice rows fan out when joined to them."""
    duplicate_rates = (
        rates.groupBy("rate_date", "currency")
        .agg(
            F.count("*").alias("row_count"),
            F.min("rate_to_usd").alias("min_rate"),
            F.max("rate_to_usd").alias("max_rate"),
        )
        .filter(F.col("row_count") > 1)
    )
    invoice_counts = (
        invoices.filter(F.col("currency") != BASE_CURRENCY)
        .groupBy(F.col("invoice_date").alias("rate_date"), "currency")
        .agg(F.count("*").alias("invoice_row_count"))
    )
    return duplicate_rates.join(
        invoice_counts, ["rate_date", "currency"], "left"
    ).withColumn("invoice_row_count", coalesce_zero("invoice_row_count", "long"))


def _iter_violations(
    relations: Relations, check_type: type[Check]
) -> Iterator[tuple[_Source, Check, DataFrame]]:
    for source in _SOURCES:
        for check in source.checks(check_type):
            yield source, check, check.violations(relations[source.view], relations)
