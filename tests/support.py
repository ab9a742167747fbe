"""Helpers for building small inputs and comparing results."""

import contextlib
import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.sources.schemas import ALL_TABLES

DEFAULT_PURCHASE = {
    "card_id": "card",
    "merchant_id": "shop",
    "authorized_flag": "Y",
    "category_1": "N",
    "category_2": 1.0,
    "category_3": "A",
    "city_id": 1,
    "state_id": 1,
    "subsector_id": 1,
    "merchant_category_id": 1,
    "installments": 1,
    "month_lag": 0,
    "purchase_amount": -0.5,
    "purchase_date": dt.datetime(2018, 1, 15, 12),
}


def make_purchase(**overrides) -> dict:
    return DEFAULT_PURCHASE | overrides


def write_table(
    folder: Path, name: str, rows: Iterable[Mapping] | pa.Table, part: str | None = None
) -> None:
    """Write an input table as a single Parquet file, or add a part file to its folder if ``part`` is set."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), to_arrow_schema(ALL_TABLES[name]))
    )
    path = Path(folder) / f"{name}.parquet"
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(table, path)


def read_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return pa.table(connection.sql(sql))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def _sort_rows(table: pa.Table) -> pa.Table:
    non_float_columns = [
        name
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    ]
    sort_keys = {
        name: table[name]
        for name in non_float_columns
        if not pa.types.is_list(table[name].type)
    }
    sort_keys |= {
        name: pc.round(table[name], 5)
        for name in table.column_names
        if name not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                f"{name} differs: {next(pair for pair in pairs if pair[0][name] != pair[1][name])}"
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextlib.contextmanager
def spark_settings(spark, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
