"""Corpus table loading and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or directory expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def sanitize_utf8(column: str) -> Column:
    """Make a text column safe to decode in Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_texts_with_ids(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and binary ``text`` from rows with a non-null id."""
    columns = F.col(id_column).cast("long").alias("doc_id"), text_bytes(
        text_column
    ).alias("text")
    return docs.filter(F.col(id_column).isNotNull()).select(*columns)


def filter_by_doc_ids(
    docs: DataFrame, ids_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return all columns of the documents whose id matches a ``doc_id`` in ``ids_df``.

    Rows are deduplicated by id, keeping the same row in every run.
    """
    keyed_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return (
        keyed_df.join(ids_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .select("row.*")
    )
