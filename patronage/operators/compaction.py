"""Downcasting of numeric columns to the narrowest types that fit their values."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from patronage.functions.numeric import finite

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT32_MAX = (2 - 2**-23) * 2.0**127


class TypeChoice(NamedTuple):
    """A numeric column, the range of its finite values and the type chosen for it."""

    column_name: str
    source_type: str
    min_value: float | None
    max_value: float | None
    compact_type: str


def _compact_type(
    source_type: str, min_value: float, max_value: float, keep_double: bool
) -> str:
    if source_type not in _INTEGER_BITS:
        return (
            "float"
            if -FLOAT32_MAX < min_value and max_value < FLOAT32_MAX and not keep_double
            else source_type
        )
    for type_name, bits in _INTEGER_BITS.items():
        if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1:
            return type_name
    return "bigint"


def choose_types(df: DataFrame, narrow_doubles: bool = True) -> list[TypeChoice]:
    """Choose, for each numeric column, the narrowest type whose bounds strictly contain its finite values.

    Columns with no finite values and double columns containing an infinity keep their type. If
    ``narrow_doubles`` is false, all double columns keep their type.
    """
    numeric_dtypes = [
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype in (*_INTEGER_BITS, "float", "double")
    ]
    if not numeric_dtypes:
        return []
    range_aggs = []
    for name, dtype in numeric_dtypes:
        value = col(name) if dtype in _INTEGER_BITS else finite(col(name))
        has_infinity = bool_or(F.abs(col(name).cast("double")) == math.inf)
        range_aggs.append(struct(F.min(value), F.max(value), has_infinity))
    choices = []
    for (name, dtype), (min_value, max_value, has_infinity) in zip(
        numeric_dtypes, df.agg(*range_aggs).first(), strict=True
    ):
        if min_value is None:
            choices.append(TypeChoice(name, dtype, None, None, dtype))
        else:
            compact_type = _compact_type(
                dtype, min_value, max_value, has_infinity or not narrow_doubles
            )
            choices.append(
                TypeChoice(
                    name, dtype, float(min_value), float(max_value), compact_type
                )
            )
    return choices


def downcast_types(df: DataFrame, choices: list[TypeChoice]) -> DataFrame:
    """Cast to the chosen types. Integer casts are lossless; doubles cast to float keep about seven digits."""
    return df.withColumns(
        {
            choice.column_name: df[choice.column_name].cast(choice.compact_type)
            for choice in choices
        }
    )
