"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators.frames import from_rows

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size row key draw repeat record content bucket kept component root node words start block slot shard epoch "
    "place id vector length token_ids payload original _size _stretch _start with.dot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one\n",
    "two words",
    "École ÉCOLE école",
    "no break space\x85and\x1cseparator",
    "zero\0byte \0",
    "漢字 🙂 é",
    "x" * 70_000,
    "again " * 3_000,
]


def random_words(seed: int, count: int, vocabulary: int = 5_000) -> list[str]:
    """Generate ``count`` random words of varying length."""
    rng = random.Random(seed)
    return [
        f"w{word_id}" * (1 + word_id % 3)
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, adding every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(from_rows(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def stored(source_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(source_dir, f"{table_name}.parquet"))


def run_reference_sql(docs: pa.Table, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        return connection.register("documents", docs).sql(query).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
