"""Constants and helpers shared by all change feed consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.sources.schemas import CHANGE_HEADER

# Columns that order changes as they occurred in the source system.
CHANGE_ORDER = ("changed_at", "change_id")

# Label of the initial snapshot load, before any changes are applied.
INITIAL_LOAD_LABEL = "initial"


def with_null_change_order(df: DataFrame) -> DataFrame:
    """Add null ordering columns to snapshot rows so they sort before all changes."""
    return df.withColumns(
        {name: F.lit(None).cast(CHANGE_HEADER[name].dataType) for name in CHANGE_ORDER}
    )
