"""Numeric encodings for conditions, flags and categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def yes_no(flag: Column, default: int | None = None) -> Column:
    """Map exactly ``Y`` to 1, exactly ``N`` to 0 and anything else to ``default``."""
    return when(flag == "Y", 1).when(flag == "N", 0).otherwise(default)


def indicator_column_name(column: str, level: object) -> str:
    """Return the indicator column name for one level of a column, such as ``category_3_a``."""
    return f"{column}_{str(level).lower()}"


def one_hot_encode(vocabulary: Mapping[str, Sequence]) -> dict[str, Column]:
    """Build one indicator per column and level. Null and out-of-vocabulary values are encoded as all zeros."""
    indicators = {}
    for column, levels in vocabulary.items():
        value = col(column)
        for level in levels:
            name = indicator_column_name(column, level)
            if name in indicators:
                raise ValueError(f"two levels would share the indicator {name}")
            indicators[name] = indicator(value == level)
    return indicators
