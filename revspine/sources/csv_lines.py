"""Permissive line-based reader for CSV deliveries: invalid lines are quarantined with a reason.

``from_csv`` silently repairs malformed quoting and cannot report which field is invalid, so
lines are split with regular expressions, which still run in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.operators.frames import union_all, with_columns_once
from revspine.sources.csv_values import DELIVERY_PATTERNS, parse_value
from revspine.sources.schemas import RAW_SCHEMAS, STRING

DELIVERED_TABLES = ("raw_accounts", "raw_subscriptions", "raw_invoices")
QUARANTINE = "quarantine"

# Deduplication key for redelivered lines. File names are reused, so it includes a content hash.
IDENTITY_COLUMNS = ["file_name", "line_no", "line_hash"]

# Columns that trace a loaded record back to its source line.
LINEAGE_COLUMNS = ("line_id", *IDENTITY_COLUMNS)

# An RFC 4180 field: either quoted with inner quotes doubled, or containing no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# A record and its line terminator. Only correctly quoted records may span lines, so an unmatched
# quote invalidates its own line rather than the rest of the file.
_FILE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"(?!\z)({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+|[^\n]*?)(?:\r?\n|\z)"
)

# An otherwise valid line that ends inside a quoted field, and a line that is a complete record.
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FILE_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
_RECORD_END_PATTERN = rf"\A{_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+\r?\z"

# The unquoted text of a field, or null if it is empty.
_UNQUOTE_SQL = """
    CASE WHEN {field} IN ('', '""') THEN NULL
         WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
         ELSE {field} END
"""


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files ``<folder>/<table>/<file>`` as numbered lines. A multiline record counts as one line.

    Files are never loaded whole. One task sorts and numbers each file's lines, spilling to disk if needed.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    records = _merge_quoted_lines(lines).select(
        "path",
        "run",
        F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD_PATTERN))),
    )
    numbered = records.select(
        F.substring_index("path", "/", -2).alias("file_name"),
        F.row_number()
        .over(Window.partitionBy("path").orderBy("run", "pos"))
        .alias("line_no"),
        F.col("col").alias("line"),
    )
    return numbered.selectExpr(
        "xxhash64(file_name, line_no - 1, line) AS line_id",
        "substring_index(file_name, '/', 1) AS table_name",
        "*",
    )


def get_accepted_records(lines: DataFrame, table: str) -> DataFrame:
    """Return the valid, typed records of one raw table with their lineage columns."""
    return _filter_accepted(_parse_records(_get_data_records(lines), table), table)


def split_delivery(lines: DataFrame) -> dict[str, DataFrame]:
    """Return accepted records by raw table name, and rejected lines under ``quarantine``.

    The ``reason`` is ``structure`` for malformed quoting, a wrong field count or an unknown table.
    Otherwise it is ``value``, and ``column_name`` holds the first invalid column.
    """
    records = _get_data_records(lines)
    parsed = {table: _parse_records(records, table) for table in DELIVERED_TABLES}
    rejected = [
        df.filter("reason IS NOT NULL").select(
            *records.columns, "reason", "column_name"
        )
        for df in parsed.values()
    ]
    unknown_table_records = records.filter(
        ~F.col("table_name").isin(*DELIVERED_TABLES)
    ).withColumn("reason", F.lit("structure"))
    accepted = {table: _filter_accepted(df, table) for table, df in parsed.items()}
    return accepted | {QUARANTINE: union_all([*rejected, unknown_table_records])}


def _merge_quoted_lines(lines: DataFrame) -> DataFrame:
    """Concatenate lines that a quoted field may span into one ``run``. Every other line gets its own."""
    line = F.col("value")
    quote_prefixed_line = F.concat(F.lit('"'), line)
    has_quote_boundary = line.contains('"') & ~quote_prefixed_line.rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    file_window = Window.partitionBy("path").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = file_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_opening_quote = F.last(
        F.when(has_quote_boundary, line.rlike(_UNCLOSED_QUOTE_PATTERN)),
        ignorenulls=True,
    ).over(preceding_window)
    has_closing_quote = F.last(
        F.when(has_quote_boundary, quote_prefixed_line.rlike(_RECORD_END_PATTERN)),
        ignorenulls=True,
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    return (
        lines.withColumn(
            "continues",
            has_opening_quote
            & has_closing_quote.over(file_window.orderBy(F.desc("place"))),
        )
        .withColumn(
            "run",
            F.count_if(~F.col("continues").eqNullSafe(True)).over(
                file_window.orderBy("place")
            ),
        )
        .groupBy("path", "run")
        .agg(F.concat(text, F.lit("\n")).alias("text"))
    )


def _get_data_records(lines: DataFrame) -> DataFrame:
    line_hash = F.unhex(F.sha2(F.concat_ws("\n", "table_name", "line"), 256))
    return lines.filter("line_no <> 1 AND line <> ''").withColumn(
        "line_hash", line_hash
    )


def _filter_accepted(parsed: DataFrame, table: str) -> DataFrame:
    return parsed.filter("reason IS NULL").select(
        *LINEAGE_COLUMNS, *RAW_SCHEMAS[table].names
    )


def _parse_records(records: DataFrame, table: str) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    text_columns = {
        f"{name}_text": F.expr(_UNQUOTE_SQL.format(field=f"get(fields, {i})"))
        for i, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: parse_value(
            F.col(f"{field.name}_text"), field.dataType, DELIVERY_PATTERNS
        )
        for field in schema
    }
    df = records.filter(F.col("table_name") == table)
    for columns in (
        {"fields": _split_fields(F.col("line"))},
        text_columns,
        typed_columns,
    ):
        df = with_columns_once(df, columns)

    is_well_formed = F.array_size("fields").eqNullSafe(len(schema))
    non_string_names = (field.name for field in schema if field.dataType != STRING)
    first_invalid_column = F.coalesce(
        *(
            F.when(F.isnotnull(f"{name}_text") & F.isnull(name), name)
            for name in non_string_names
        )
    )
    reason = F.when(~is_well_formed, "structure").when(
        first_invalid_column.isNotNull(), "value"
    )
    return df.withColumns(
        {"reason": reason, "column_name": F.when(is_well_formed, first_invalid_column)}
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )
