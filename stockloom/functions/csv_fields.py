"""Strict CSV parsing for string columns.

Spark's CSV reader accepts stray quotes, padded numbers and thousands separators. Manually entered
uploads must be rejected for exactly those errors, so they are parsed with these functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Possessive quantifiers prevent backtracking, giving linear time and constant stack depth for any line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_INTEGER_PATTERN = r"-?[0-9]++"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    DoubleType: _NUMBER_PATTERN,
    BooleanType: r"(?i:true|false)",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    A field must either contain no quotes, or be fully quoted with inner quotes doubled.
    """
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        has_valid_quoting, F.transform(fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
