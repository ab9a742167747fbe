"""Helpers for validating, renaming and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    split,
    struct,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.functions.numeric import finite


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` listing all required columns that are missing, if any."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_cols)}"
        )


def align_columns(
    df: DataFrame, names: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Select exactly the given columns, in the given order."""
    require_columns(df, names, table_name)
    return df.selectExpr(*map(quoted, names))


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "the table"
) -> DataFrame:
    """Select exactly the schema's columns, in schema order, and cast them to the schema's types."""
    require_columns(df, schema.names, table_name)
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def alias_expressions(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each Column or SQL expression with its mapping key, for use in ``select`` or ``agg``."""
    return [
        (
            expr(f"{expression} AS {quoted(name)}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Add a prefix to the name of every non-key column."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first, e.g. after joining tables with overlapping columns."""
    unique_names = list(dict.fromkeys(df.columns))
    indexed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return indexed_df.select(
        *(f"column_{df.columns.index(name)}" for name in unique_names)
    ).toDF(*unique_names)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN and infinities."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns({name: finite(col(name)) for name in floating_columns(df)})


def filter_not_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(lambda acc, name: acc.where(isnotnull(name)), names, df)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        *(
            df.select(lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        )
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, sent to the JVM as a single SQL expression."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a long list of strings or finite numbers, sent to the JVM as a single literal."""
    return split(lit("\x1f".join(map(str, values))), "\x1f").cast(
        f"array<{element_type}>"
    )


def select_finite_doubles(
    df: DataFrame, id_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Select ``id_cols``, then the ``names`` columns cast to double with NaN and infinities replaced by null."""
    double_exprs = (
        f"if(abs(double({c})) < double('inf'), double({c}), null) AS {c}"
        for c in map(quoted, names)
    )
    return df.selectExpr(*map(quoted, id_cols), *double_exprs)


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric columns to one row per input row and column, with the column name and its value as a double."""
    # Build the array in a separate projection because Spark only applies codegen to generators with narrow input.
    array_df = df.select(*id_cols, double_array(columns).alias("_cells"))
    exploded_df = array_df.select(
        *id_cols, posexplode_outer("_cells").alias("_position", value)
    )
    return exploded_df.select(
        *id_cols, constant_array(columns, "string")[col("_position")].alias(name), value
    )


def record_array(records: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per record. Field values may be expressions or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in records
        )
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return inline(record_array(records))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of settings or fitted values, that can be read without a Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
