"""Jobs that ingest raw files into typed, compact tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.concurrency import map_concurrently, map_concurrently_to_dict
from patronage.operators.columns import create_local_df, union_labelled
from patronage.operators.compaction import choose_types, downcast_types
from patronage.operators.profile import distinct_report
from patronage.sources.csv_files import read_csv
from patronage.sources.deliveries import DeliveryStore
from patronage.sources.files import join_path
from patronage.sources.schemas import SOURCE_TABLES
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace


def load_source_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the five ``NAME.csv`` inputs with their declared schemas and write them as typed tables.

    ``output/typed`` can then serve as the input directory of every other job; a rerun overwrites its tables.
    Returns each written column's type and its row, null and distinct counts.
    """
    typed_workspace = Workspace.open(spark, output).section("typed")

    def read_source(name: str) -> DataFrame:
        return read_csv(
            spark, join_path(data_dir, f"{name}.csv"), SOURCE_TABLES[name], multi_line
        )

    def write_and_profile(name: str) -> DataFrame:
        return distinct_report(typed_workspace.write(f"{name}.parquet", sources[name]))

    # Validate all headers before overwriting any existing table.
    sources = map_concurrently_to_dict(spark, read_source, SOURCE_TABLES)
    return union_labelled(
        "table_name", map_concurrently_to_dict(spark, write_and_profile, sources)
    )


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV deliveries into typed transactions, and quarantine malformed lines with a reason.

    Files already ingested into ``output`` are skipped. Returns every stored line with its status.
    """
    store = DeliveryStore(Workspace.open(spark, output).section("deliveries"))
    store.load(Tables(spark, data_dir).read("transaction_files"))
    return store.lines()


def compact_numeric_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    narrow_doubles: bool = True,
) -> DataFrame:
    """Downcast the numeric columns of the source tables to the narrowest types that fit their values.

    The tables are written to ``output/compact``. Returns each numeric column's range and chosen type.
    """
    tables = Tables(spark, data_dir)
    compact_workspace = Workspace.open(spark, output).section("compact")

    def downcast_table(name: str) -> list[tuple]:
        type_choices = choose_types(tables.read(name), narrow_doubles)
        compact_workspace.write(
            f"{name}.parquet", downcast_types(tables.read(name), type_choices)
        )
        return [(name, *choice) for choice in type_choices]

    return create_local_df(
        spark,
        [
            row
            for rows in map_concurrently(spark, downcast_table, SOURCE_TABLES)
            for row in rows
        ],
        "table_name string, column_name string, source_type string, "
        "min_value double, max_value double, compact_type string",
    )
