"""Publish models to the session catalog, with comments and tags."""

import logging
import threading
import uuid
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revspine import filesystem
from revspine.concurrency import map_concurrently
from revspine.defaults import AS_OF
from revspine.functions.text import quote_sql_string
from revspine.models import bronze, gold
from revspine.models.billing import MODELS, Billing
from revspine.models.glossary import COLUMN_COMMENTS
from revspine.models.model import GOLD, Model, Relations, parameters
from revspine.models.monthly import MONTH_SPINE
from revspine.session import with_settings
from revspine.sinks.tables import SnapshotTable
from revspine.sources.schemas import RAW_SCHEMAS
from revspine.workspace import new_scratch_folder

logger = logging.getLogger(__name__)

# The partition column, which comes last in a partitioned catalog table.
YEAR_COLUMN = "calendar_year"

# Discover partitions from the table directory, so that changing the table location swaps them all at once.
_UNMANAGED_PARTITIONS_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}

# That setting is session-wide, so tables that are written concurrently are registered one at a time.
_CATALOG_LOCK = threading.Lock()

# The catalog schema of each raw table and model. Any other table must be qualified as ``schema.table``.
_SCHEMA_BY_RELATION = {name: "raw" for name in RAW_SCHEMAS} | {
    model.name: model.layer.schema
    for model in (*MODELS.values(), bronze.DELIVERED_INVOICES)
}


class Warehouse:
    """Manages the ``raw``, ``staging``, ``intermediate``, ``marts`` and result schemas, with data under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.schema_prefix = schema_prefix
        self._created_schemas: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return the warehouse in ``output_dir``, or a trial warehouse in a scratch directory if it is ``None``.

        A trial warehouse uses isolated schemas, so it never overwrites a published relation.
        """
        if output_dir is not None:
            return cls(spark, output_dir)
        warehouse = cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            schema_prefix=f"trial_{uuid.uuid4().hex[:8]}_",
        )
        logger.info(
            "Trial run: schemas begin with %s, and the data lies in %s",
            warehouse.schema_prefix,
            warehouse.root,
        )
        return warehouse

    def qualified_name(self, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return self.schema_prefix + ".".join(_place_of(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a published relation through the catalog."""
        return self.spark.table(self.qualified_name(name))

    def storage(self, name: str) -> SnapshotTable:
        """Return the underlying snapshot table, which can be read without the catalog."""
        return SnapshotTable(self.spark, "/".join((self.root, *_place_of(name))))

    def stored(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table from storage. If it is partitioned and ``since`` is set, prune partitions for earlier years."""
        df = self.storage(name).read()
        return (
            df.filter(F.col(YEAR_COLUMN) >= since.year)
            if since and YEAR_COLUMN in df.columns
            else df
        ).drop(YEAR_COLUMN)

    def register_source(self, name: str, path: str) -> None:
        """Register a raw source as an external table, so that views can reference it."""
        self._refuse_managed(name)
        with _CATALOG_LOCK:
            self._point_table(
                name,
                RAW_SCHEMAS[name],
                path,
                "Source table, as delivered.",
                {"layer": "raw"},
            )

    def publish_view(self, model: Model, as_of: date) -> None:
        """Create or replace a model's view. Its inputs must already be published."""
        self._create_schema(model.name)
        inputs = {source: self.qualified_name(source) for source in model.inputs}
        query = model.view_query.format(**parameters(self.spark, as_of), **inputs)
        columns_ddl = ", ".join(
            f"{name} COMMENT {quote_sql_string(COLUMN_COMMENTS[name])}"
            for name in model.columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified_name(model.name)} ({columns_ddl})"
            f" COMMENT {quote_sql_string(model.description)} TBLPROPERTIES ({_format_properties(model.layer.tags)})"
            f" AS SELECT {', '.join(model.columns)} FROM ({query})"
        )

    def publish_table(self, model: Model, df: DataFrame) -> DataFrame:
        """Overwrite a model's table with ``df`` and return the stored rows."""
        df = df.select(*model.columns)
        if model.dated_by:
            df = df.withColumn(
                YEAR_COLUMN, F.year(model.dated_by)
            ).sortWithinPartitions(YEAR_COLUMN, model.dated_by)
        commented_columns = (
            df[name].alias(name, metadata={"comment": COLUMN_COMMENTS[name]})
            for name in df.columns
        )
        return self.publish(
            model.name,
            df.select(*commented_columns),
            model.description,
            model.layer.tags,
        ).drop(YEAR_COLUMN)

    def publish(
        self, name: str, df: DataFrame, comment: str, tags: dict[str, str]
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned by ``calendar_year`` if present, and return the stored rows.

        The catalog location is updated only after the write completes, so readers see
        either the old table or the new one, even if the job fails partway through.
        """
        self._refuse_managed(name)
        snapshot_table = self.storage(name)
        stored_df = snapshot_table.replace(
            df, partition_by=YEAR_COLUMN if YEAR_COLUMN in df.columns else None
        )
        with _CATALOG_LOCK:
            self._point_table(
                name,
                df.schema.toNullable(),
                snapshot_table.latest().path,
                comment,
                tags,
            )
        return stored_df

    def publish_gold(self, silver_relations: Relations) -> dict[str, DataFrame]:
        """Rebuild all gold tables from the silver relations and return them keyed by name."""
        tables = gold.build_gold_tables(silver_relations)
        return map_concurrently(
            self.spark,
            lambda name: self.publish_table(MODELS[name], tables[name]),
            tables,
        )

    def _create_schema(self, name: str) -> None:
        schema, _ = _place_of(name)
        if schema not in self._created_schemas:
            location = quote_sql_string(f"{self.root}/{schema}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_prefix}{schema} LOCATION {location}"
            )
            self._created_schemas.add(schema)

    def _refuse_managed(self, name: str) -> None:
        """Raise if the table exists and is not external.

        A managed table is not owned by this warehouse, and replacing it would delete its files.
        """
        table = self.qualified_name(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} exists and is not an external table; it will not be replaced."
            )

    def _point_table(
        self,
        name: str,
        schema: StructType,
        path: str,
        comment: str,
        tags: dict[str, str],
    ) -> None:
        self._create_schema(name)
        table = self.qualified_name(name)
        location = quote_sql_string(filesystem.qualify_path(self.spark, path))
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema.toDDL() == schema.toDDL():
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                self.spark.sql(
                    f"ALTER TABLE {table} SET TBLPROPERTIES ({_format_properties(tags)})"
                )
                self.spark.sql(
                    f"COMMENT ON TABLE {table} IS {quote_sql_string(comment)}"
                )
                self.spark.catalog.refreshTable(table)
                return
            # The schema has changed. Dropping an external table leaves its files in place.
            self.spark.sql(f"DROP TABLE {table}")
        partition_clause = (
            f"PARTITIONED BY ({YEAR_COLUMN})" if YEAR_COLUMN in schema.names else ""
        )
        with with_settings(self.spark, _UNMANAGED_PARTITIONS_CONF):
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {location}"
                f" COMMENT {quote_sql_string(comment)} TBLPROPERTIES ({_format_properties(tags)})"
            )


def load_gold_tables(
    spark: SparkSession, folder: str, as_of: date = AS_OF, since: date | None = None
) -> Billing:
    """Load the gold tables from a warehouse directory, or derive them lazily from a directory of raw tables.

    Callers that need no rows dated before ``since`` can pass it to enable partition pruning.
    """
    if filesystem.exists(spark, f"{folder}/{GOLD.schema}"):
        return StoredGold(Warehouse(spark, folder), as_of, since)
    return Billing.read(spark, folder, as_of)


class StoredGold(Billing):
    """A warehouse's materialized gold tables and the date spine derived from them. Never reads raw tables."""

    def __init__(self, warehouse: Warehouse, as_of: date, since: date | None = None):
        super().__init__(cache(partial(warehouse.stored, since=since)), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        if name == MONTH_SPINE.name:
            return MONTH_SPINE.over(self["fct_subscription"], as_of=self.as_of)
        return self._read_raw(name)

    def invoice_records(self) -> DataFrame:
        return self["fct_invoice"].select(*bronze.INVOICES.columns)

    def mrr_movements(self) -> DataFrame:
        return self["fct_account_monthly_mrr"]


def _place_of(name: str) -> list[str]:
    """Return the schema and unqualified name of a table or view."""
    return (
        [_SCHEMA_BY_RELATION[name], name]
        if name in _SCHEMA_BY_RELATION
        else name.split(".")
    )


def _format_properties(tags: dict[str, str]) -> str:
    return ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in tags.items()
    )
