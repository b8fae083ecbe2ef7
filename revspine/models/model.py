"""The model abstraction: a documented Spark SQL query in one of three medallion layers."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from revspine.session import shuffle_partitions

_PARTITION_HINT = re.compile(r"/\*\+ REPARTITION\(\{partitions\}.*?\*/")


class Relations(Protocol):
    """A lookup of relations by name, such as lazy models, a warehouse or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Layer:
    """A medallion layer and the catalog schema that holds its relations."""

    name: str
    schema: str
    materialized: str
    purpose: str

    @property
    def tags(self) -> dict[str, str]:
        """The table properties set on every relation in the layer."""
        return {
            "layer": self.name,
            "product": "billing",
            "purpose": self.purpose,
            "frequency": "daily",
            "internal_use_only": "true",
        }


BRONZE = Layer("bronze", schema="staging", materialized="view", purpose="staging")
SILVER = Layer(
    "silver", schema="intermediate", materialized="view", purpose="analytics"
)
GOLD = Layer("gold", schema="marts", materialized="table", purpose="analytics")


@dataclass(frozen=True)
class Model:
    """A relation defined by ``query``, with placeholders for its ``inputs`` and the :func:`parameters`.

    If ``dated_by`` names a date column, the table is partitioned by its year and sorted by it within partitions.
    """

    name: str
    layer: Layer
    description: str
    columns: tuple[str, ...]
    inputs: tuple[str, ...]
    query: str
    dated_by: str | None = None

    @property
    def view_query(self) -> str:
        """The query without repartition hints, which would impose the publisher's partition count on every reader."""
        return _PARTITION_HINT.sub("", self.query)

    def over(
        self, *dfs: DataFrame, as_of: date | None = None, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Apply the model to one DataFrame per input, batch or streaming.

        For record-level models, ``keep`` passes through extra columns from the first input,
        such as CDC metadata or a CSV line number.
        """
        result_df = run_query(
            self.query, as_of, **dict(zip(self.inputs, dfs, strict=True))
        )
        return result_df.select(*keep, *self.columns)


def parameters(spark: SparkSession, as_of: date | None) -> dict[str, date | int | None]:
    """Return the parameters available to every query: the as-of date and the session's shuffle partition count."""
    return {"as_of": as_of, "partitions": shuffle_partitions(spark)}


def run_query(query: str, as_of: date | None, **dfs: DataFrame) -> DataFrame:
    """Run a Spark SQL query, binding its placeholders to DataFrames and the :func:`parameters`."""
    spark = next(iter(dfs.values())).sparkSession
    # spark.sql() uncaches DataFrames passed to it, so wrap each in a no-op filter to preserve the caller's cache.
    inputs = {name: df.filter("true") for name, df in dfs.items()}
    return spark.sql(query, **parameters(spark, as_of), **inputs)
