"""Strict parsing of delimited text. Unlike Spark's casts, which trim and coerce, these accept one format per type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from patronage.functions.numeric import finite

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE_PATTERN = r"\A(?:-?inf|nan)\z"
_NON_FINITE_LENIENT_PATTERN = r"(?i)\A[+-]?(?:inf|infinity|nan)\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"

# Possessive quantifiers prevent backtracking, so matching takes linear time and long lines cannot overflow the stack.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_value(
    text: Column, data_type: DataType, lenient: bool = False
) -> tuple[Column, Column]:
    """Parse a string as ``data_type``, returning the value and a flag that marks non-null but malformed input.

    ``inf``, ``-inf`` and ``nan`` are valid and parse to null. ``lenient`` also accepts their alternative
    spellings (``Infinity``, ``NaN``) and fractional seconds, as found in database exports.
    """
    if isinstance(data_type, StringType):
        return text, lit(False)
    parsed = text.try_cast(data_type)
    if isinstance(data_type, FractionalType):
        non_finite_pattern = (
            _NON_FINITE_LENIENT_PATTERN if lenient else _NON_FINITE_PATTERN
        )
        return finite(parsed), text.isNotNull() & ~text.rlike(
            _DECIMAL_PATTERN
        ) & ~text.rlike(non_finite_pattern)
    if isinstance(data_type, IntegralType):
        well_formed = text.rlike(_INTEGER_PATTERN)
    elif isinstance(data_type, TimestampNTZType):
        well_formed = text.rlike(
            _TIMESTAMP_PATTERN + (r"(?:\.[0-9]{1,9})?\z" if lenient else r"\z")
        )
    else:
        well_formed = lit(True)
    return parsed, text.isNotNull() & (~well_formed | parsed.isNull())
