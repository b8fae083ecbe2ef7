"""Helpers for building small test inputs and comparing results with reference SQL."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from revspine import crosscheck, filesystem
from revspine.defaults import AS_OF
from revspine.models.billing import Billing
from revspine.sinks.tables import VersionedFolder
from revspine.sources.schemas import SCHEMAS
from revspine.workspace import new_scratch_folder

STATEMENTS = crosscheck.get_statements()

_CONVERTERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def subscription(
    subscription_id, account_id, price, start, end=None, **overrides
) -> dict:
    """Build a raw subscription row, defaulting to the monthly pro plan."""
    terms = {
        "plan_name": "pro",
        "plan_interval": "monthly",
        "plan_price": price,
        "start_date": start,
        "end_date": end,
    }
    return {
        "subscription_id": subscription_id,
        "account_id": account_id,
        **terms,
        **overrides,
    }


def invoice(invoice_id, day, status="paid", **overrides) -> dict:
    """Build a raw invoice row, defaulting to 100 USD for subscription S of account A."""
    defaults = {
        "account_id": "A",
        "subscription_id": "S",
        "amount": 100,
        "currency": "USD",
    }
    return {
        "invoice_id": invoice_id,
        "invoice_date": day,
        "status": status,
        **defaults,
        **overrides,
    }


def make_change(
    change_id, changed_at, record, loaded_at=None, is_deleted=False
) -> dict:
    """Build a change feed row. ``loaded_at`` defaults to ``changed_at``."""
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "loaded_at": loaded_at or changed_at,
    }
    return {**metadata, "is_deleted": is_deleted, **record}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow input table. Missing values are null; dates, timestamps and decimals may be strings."""
    schema = SCHEMAS[table_name]

    def cast_value(column, value):
        convert = _CONVERTERS.get(type(schema[column].dataType))
        return convert(value) if convert and isinstance(value, str | int) else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_billing(
    spark: SparkSession, as_of: date = AS_OF, **tables: Sequence[dict]
) -> Billing:
    """Build the billing models from raw rows. Omitted tables are empty."""
    return Billing(lambda name: make_df(spark, name, tables.get(name, [])), as_of)


def write_sources(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_files(folder: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet part file to each given table's directory, and create other missing tables as empty."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)


def run_reference_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(source_dir: str, name: str) -> list[tuple]:
    """Run the named reference SQL statement and return its sorted rows."""
    return collect_sorted_rows(run_reference_sql(source_dir, STATEMENTS[name]))


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last. Floating-point columns come last in the sort key."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    key_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in key_indices],
    )


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job: str, source_dir: str
) -> None:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(source_dir, STATEMENTS[job])
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert result.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Fail the enclosed job's ``number``-th write, leaving a corrupt file, and assert that the job raises."""
    original_save = VersionedFolder.save
    write_counter = count(1)

    def patched_save(table, write, label=None):
        def write_or_fail(path):
            if next(write_counter) == number:
                filesystem.touch(table.spark, f"{path}/part-0.parquet")
                raise InterruptedError("test stop")
            write(path)

        original_save(table, write_or_fail, label)

    with mock.patch.object(VersionedFolder, "save", patched_save), pytest.raises(
        Exception, match="test stop"
    ):
        yield


@contextmanager
def event_log(spark: SparkSession) -> Iterator[Callable[[str], Iterator[dict]]]:
    """Capture Spark's event log during the block. Yield a function for reading events by type after it exits."""
    log_dir = Path(new_scratch_folder(spark, "events"))
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir.mkdir(parents=True)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )

    def read_events(event_type: str) -> Iterator[dict]:
        with open(log_dir / "log") as log_file:
            yield from (
                json.loads(line) for line in log_file if event_type in line[:100]
            )

    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield read_events
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records that ``action`` reads from files, including in any streams or threads it starts."""
    with event_log(spark) as read_events:
        action()
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in read_events("TaskEnd")
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
