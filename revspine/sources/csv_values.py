"""Accepted formats for dates, timestamps and amounts in CSV input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ANY_YEAR_DATE_PATTERN = r"[+-]?\d{4,}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"

# Deliveries use four-digit years and no fractional seconds.
DELIVERY_PATTERNS = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    DecimalType: _NUMBER_PATTERN,
}

# An extract must be able to represent every value in its source table.
EXTRACT_PATTERNS = {
    DateType: _ANY_YEAR_DATE_PATTERN,
    TimestampNTZType: rf"{_ANY_YEAR_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?",
    DecimalType: _NUMBER_PATTERN,
}


def parse_value(
    text: Column, data_type: DataType, patterns: Mapping[type[DataType], str]
) -> Column:
    """Strictly parse ``text`` as ``data_type``, returning null if it is invalid.

    A cast alone would accept padding, exponents and partial dates, so the format is validated
    first. The cast then rejects invalid dates and numbers that overflow after half-up rounding.
    """
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{patterns[type(data_type)]}\z"), text.try_cast(data_type)
    )
