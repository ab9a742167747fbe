"""Read the input tables from a data directory."""

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.concurrency import map_concurrently_to_dict
from patronage.domain import PERIODS, SCORING, TRAIN
from patronage.operators.columns import conform_to_schema, union_labelled
from patronage.sources import files
from patronage.sources.csv_files import read_csv
from patronage.sources.schemas import ALL_TABLES, SOURCE_TABLES


class Tables:
    """Reads ``NAME.parquet``, falling back to ``NAME.csv`` (file or directory), with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        return any(self._existing_paths(name))

    def path(self, name: str) -> str:
        for path in self._existing_paths(name):
            return path
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.csv"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, failing fast if a declared column is missing."""
        if name not in self._opened:
            path, schema = self.path(name), ALL_TABLES[name]
            if path.endswith(".csv"):
                self._opened[name] = read_csv(self.spark, path, schema)
            else:
                self._opened[name] = conform_to_schema(
                    self.spark.read.parquet(path), schema, path
                )
        return self._opened[name]

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        return map_concurrently_to_dict(self.spark, self.read, names)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(ALL_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob pattern; a glob also matches a single-file table.
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(self.folder))
        return reader.parquet(files.join_path(escaped_dir, f"{{{name}.parquet}}"))

    def sources(self) -> dict[str, DataFrame]:
        """Return the card, transaction and merchant tables keyed by name."""
        return self.read_all(SOURCE_TABLES)

    def cards(self, card_sets: Sequence[str] = (TRAIN, SCORING)) -> DataFrame:
        """Return the union of the card tables, labelled by ``card_set``; scoring cards have a null target."""
        tables = map_concurrently_to_dict(
            self.spark, lambda name: self.read(f"{name}_cards"), card_sets
        )
        return union_labelled("card_set", tables)

    def periods(self) -> dict[str, DataFrame]:
        """Return the two transaction tables keyed by period."""
        return map_concurrently_to_dict(
            self.spark, lambda period: self.read(f"{period}_transactions"), PERIODS
        )

    def transactions(self) -> DataFrame:
        """Return the union of the transaction tables, labelled by ``period``."""
        return union_labelled("period", self.periods())

    def signature(self, *names: str) -> list:
        """Return a fingerprint that changes whenever any of the named tables changes."""
        return [files.signature(self.spark, self.path(name)) for name in names]

    def _existing_paths(self, name: str) -> Iterator[str]:
        paths = (
            files.join_path(self.folder, f"{name}.{extension}")
            for extension in ("parquet", "csv")
        )
        return (path for path in paths if files.exists(self.spark, path))
