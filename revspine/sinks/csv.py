"""CSV output: UTF-8, a header in every file, RFC 4180 quoting, nulls as empty fields."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from revspine.sinks.tables import VersionedFolder

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Above this scale, Spark writes zero and very small decimals in scientific notation, such as "0E-10".
_MAX_PLAIN_SCALE = 6


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new versioned subdirectory of ``folder`` and return its path.

    Sort order is preserved across part files when they are read in filename order.
    """
    exports = VersionedFolder(df.sparkSession, folder)
    exports.save(_with_plain_decimals(df).write.options(**_WRITE_OPTIONS).csv)
    return exports.latest().path


def _with_plain_decimals(df: DataFrame) -> DataFrame:
    decimal_fields = (
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    high_scale_columns = (
        field.name
        for field in decimal_fields
        if field.dataType.scale > _MAX_PLAIN_SCALE
    )
    return df.withColumns(
        {name: df[name].try_cast("string") for name in high_scale_columns}
    )
