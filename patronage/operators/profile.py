"""Column-level data profiling reports, each computed in a single scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    inline,
    isnotnull,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from patronage.operators.cells import UnpivotedTable
from patronage.operators.columns import (
    explode_records,
    constant_array,
    floating_columns,
    nullify_non_finite,
    quoted,
    record_array,
)
from patronage.operators.joins import lookup_join, materialize


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per record of literals and global aggregates, all computed in a single pass."""
    return df.agg(record_array(records).alias("records")).select(inline("records"))


def _aggregate_per_column(
    df: DataFrame, schema: StructType, build_aggs: Callable[[str, DataType], list[str]]
) -> DataFrame:
    """Return one row per schema field, evaluating the SQL aggregates from ``build_aggs`` over ``df``."""
    records = (
        f"struct({', '.join(build_aggs(field.name, field.dataType))})"
        for field in schema
    )
    stats = df.agg(F.expr(f"array({', '.join(records)})").alias("records")).select(
        posexplode("records")
    )
    return stats.select(
        constant_array(schema.names, "string")[col("pos")].alias("column_name"), "col.*"
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Report each column's type, count of finite non-null values, and min and max as numbers or strings."""

    def build_aggs(name: str, data_type: DataType) -> list[str]:
        is_numeric = isinstance(data_type, NumericType)
        bounds = {stat: f"{stat}({quoted(name)})" for stat in ("min", "max")}
        if isinstance(data_type, (TimestampNTZType, TimestampType)):
            bounds = {
                stat: f"substring_index(string({expr}), '.', 1)"
                for stat, expr in bounds.items()
            }
        return [
            f"'{data_type.simpleString()}' AS data_type",
            "count(*) AS row_count",
            f"count({quoted(name)}) AS filled_count",
            *(
                f"double({expr if is_numeric else 'null'}) AS {stat}_number"
                for stat, expr in bounds.items()
            ),
            *(
                f"string({'null' if is_numeric else expr}) AS {stat}_text"
                for stat, expr in bounds.items()
            ),
        ]

    return _aggregate_per_column(nullify_non_finite(df), df.schema, build_aggs)


def missing_report(df: DataFrame) -> DataFrame:
    """Report the columns containing nulls, NaN or infinities, with each count and the combined percentage."""
    float_cols = floating_columns(df)

    def build_aggs(name: str, _: DataType) -> list[str]:
        null_count = f"count(*) - count({quoted(name)})"
        nan_count = f"count_if(isnan({quoted(name)}))" if name in float_cols else "0L"
        inf_count = (
            f"count_if(abs({quoted(name)}) = double('inf'))"
            if name in float_cols
            else "0L"
        )
        return [
            f"{null_count} AS null_count",
            f"{nan_count} AS nan_count",
            f"{inf_count} AS infinite_count",
            f"try_divide(100d * ({null_count} + {nan_count} + {inf_count}), count(*)) AS missing_percent",
        ]

    return _aggregate_per_column(df, df.schema, build_aggs).filter(
        col("missing_percent") > 0
    )


def distinct_report(df: DataFrame) -> DataFrame:
    """Report each column's type, row count, null count and exact distinct count."""
    unpivoted = UnpivotedTable.of(df, df.columns)

    def build_aggs(name: str, data_type: DataType) -> list[str]:
        predicate = f"place = {unpivoted.names.index(name)}"
        value_col = unpivoted.slot_of[name]
        return [
            f"'{data_type.simpleString()}' AS data_type",
            f"coalesce(sum(if({predicate}, weight, 0)), 0) AS row_count",
            f"coalesce(sum(if({predicate} AND {value_col} IS NULL, weight, 0)), 0) AS null_count",
            f"count(if({predicate}, {value_col}, null)) AS distinct_count",
        ]

    return _aggregate_per_column(unpivoted.frequencies(), df.schema, build_aggs)


def value_counts(df: DataFrame, columns: Sequence[str], decimals: int = 1) -> DataFrame:
    """Count the rows for each finite non-null value of each categorical column, with values formatted as strings.

    Rows are pre-aggregated by value combination, so unpivoting and formatting run once per combination
    rather than once per row.
    """
    categorical_df = nullify_non_finite(df.select(*columns))
    float_cols = floating_columns(categorical_df)

    def format_value(name: str) -> Column:
        if name in float_cols:
            return when(
                isnotnull(name),
                format_string(f"%.{decimals}f", F.round(name, decimals)),
            )
        return col(name).cast("string")

    return (
        categorical_df.groupBy(*columns)
        .agg(count("*").alias("_rows"))
        .select(
            "_rows",
            explode_records(
                {"column_name": name, "value": format_value(name)} for name in columns
            ),
        )
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("row_count"))
    )


def condition_percentages(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Report the count and percentage of rows matching each named condition."""
    return aggregate_to_rows(
        df,
        (
            {
                "measure": name,
                "matching_rows": count_if(condition),
                "total_rows": count("*"),
                "percent": try_divide(100.0 * count_if(condition), count("*")),
            }
            for name, condition in conditions.items()
        ),
    )


def cohort_frequencies(
    df: DataFrame, columns: Sequence[str], in_cohort: Column
) -> DataFrame:
    """Compute row counts and proportions inside and outside a cohort, per column and non-null level."""
    level_counts = materialize(
        df.select(
            in_cohort.alias("_member"),
            explode_records({"feature": c, "level": col(c)} for c in columns),
        )
        .filter(isnotnull("level"))
        .groupBy("feature", "level")
        .agg(count("*").alias("all_rows"), count_if("_member").alias("cohort_rows"))
        .withColumn("other_rows", col("all_rows") - col("cohort_rows"))
    )
    totals = level_counts.groupBy("feature").agg(
        F.sum("cohort_rows").alias("_cohort"), F.sum("other_rows").alias("_other")
    )
    return lookup_join(level_counts, materialize(totals), ["feature"]).select(
        *level_counts.columns,
        (col("cohort_rows") / col("all_rows")).alias("cohort_rate"),
        try_divide("cohort_rows", "_cohort").alias("share_of_cohort"),
        try_divide("other_rows", "_other").alias("share_of_other"),
    )
