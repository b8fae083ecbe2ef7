"""Strict CSV reader: any malformed line fails the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revspine.sources.csv_values import EXTRACT_PATTERNS, parse_value

_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Headers must match the columns of ``schema``.

    Quoted fields may contain newlines, so files are not splittable: supply large tables as
    multiple files. Values are read as strings and cast here because Spark's CSV parser would
    read ``"1,5"`` as 15.
    """
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    records = spark.read.schema(string_schema).options(**_READ_OPTIONS).csv(path)
    return records.select(
        *(_parse_field(field, path).alias(field.name) for field in schema)
    )


def _parse_field(field: StructField, path: str) -> Column:
    text = F.nullif(field.name, F.lit(""))
    if isinstance(field.dataType, StringType):
        return text
    error_message = F.concat(
        F.lit(f"{field.name} is no valid {field.dataType.simpleString()} in {path}: "),
        text,
    )
    value = parse_value(text, field.dataType, EXTRACT_PATTERNS)
    return F.when(F.isnotnull(text), F.coalesce(value, F.raise_error(error_message)))
