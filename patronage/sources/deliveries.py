"""Parse raw CSV deliveries (one row per file) line by line into typed transactions."""

import operator
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from patronage.functions.parsing import field_text, parse_value, split_fields
from patronage.operators.columns import union_all
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.workspace import Workspace

REQUIRED_COLUMNS = ("card_id", "month_lag", "purchase_date")
STATUS_OK = "ok"


def _split_numbered_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, each with its header's field count and column positions."""
    header = transform(split_fields(get("lines", 0)), field_text)
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in TRANSACTIONS.names)
    )
    return (
        deliveries_df.select("file_name", split("content", r"\r?\n").alias("lines"))
        .withColumn("header", header)
        .select(
            "file_name",
            "lines",
            array_size("header").alias("width"),
            positions.alias("positions"),
        )
        .select(
            "file_name",
            "width",
            "positions",
            posexplode("lines").alias("index", "raw_text"),
        )
        .filter((col("index") > 0) & (col("raw_text") != ""))
        .select(
            "file_name",
            (col("index") + 1).alias("line_no"),
            "raw_text",
            "width",
            "positions",
        )
    )


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse ``(file_name, content)`` into one row per data line, with a status and the transaction columns.

    The status is the first match among ``bad_shape`` (malformed quoting, or a field count that differs from
    the header's), ``bad_value``, ``missing_required`` and ``ok``. Valid lines have typed values; invalid
    lines have ``raw_text``. Lines are repartitioned before parsing so that a very large file is not parsed
    by a single task.
    """
    line_columns = ["file_name", "line_no", "raw_text"]
    raw_fields_df = (
        _split_numbered_lines(deliveries_df)
        .repartition("file_name", "line_no")
        .withColumn("fields", split_fields(col("raw_text")))
        .select(
            *line_columns,
            coalesce(array_size("fields") != col("width"), lit(True)).alias(
                "misshapen"
            ),
            *(
                field_text(get("fields", col("positions")[index])).alias(name)
                for index, name in enumerate(TRANSACTIONS.names)
            ),
        )
    )
    parsed = {
        field.name: parse_value(col(field.name), field.dataType)
        for field in TRANSACTIONS
    }
    status = (
        when(col("misshapen"), "bad_shape")
        .when(
            reduce(operator.or_, (is_invalid for _, is_invalid in parsed.values())),
            "bad_value",
        )
        .when(
            reduce(operator.or_, (isnull(name) for name in REQUIRED_COLUMNS)),
            "missing_required",
        )
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    return raw_fields_df.withColumn("status", status).select(
        "file_name",
        "line_no",
        "status",
        *(when(is_valid, value).alias(name) for name, (value, _) in parsed.items()),
        when(~is_valid, col("raw_text")).alias("raw_text"),
    )


class DeliveryStore:
    """Stores the parsed lines of all ingested files. Each file is identified by name and loaded only once.

    A load parses its files once and writes the lines to the ``outcome=accepted`` and ``outcome=rejected``
    partitions. Its file manifest is written last as the commit marker, so an interrupted load is safe to retry.
    """

    def __init__(self, workspace: Workspace):
        self.work = workspace

    def load(self, deliveries_df: DataFrame) -> None:
        """Ingest the files that have not been loaded yet."""
        completed_loads = self._finished_loads()
        if completed_loads:
            loaded_files_df = union_all(
                *(load.read("files") for load in completed_loads)
            )
            deliveries_df = deliveries_df.join(
                loaded_files_df, "file_name", "left_anti"
            )
            if deliveries_df.isEmpty():
                return
        outcome = when(col("status") == STATUS_OK, "accepted").otherwise("rejected")
        load = self._load_folder(len(completed_loads))
        load.write(
            "lines",
            parse_deliveries(deliveries_df).withColumn("outcome", outcome),
            ["outcome"],
        )
        load.write("files", deliveries_df.select("file_name"))

    def lines(self) -> DataFrame:
        """Return all stored lines with their status; transaction columns are null unless it is ``ok``."""
        return self._stored().select(
            "file_name", "line_no", "status", *TRANSACTIONS.names
        )

    def load_count(self) -> int:
        """Return the number of completed loads. Loads are numbered from 0."""
        return len(self._finished_loads())

    def accepted(self, first_load: int = 0) -> DataFrame:
        """Return the valid lines from load ``first_load`` onward as a transaction table."""
        return (
            self._stored(first_load)
            .filter(col("outcome") == "accepted")
            .select(*TRANSACTIONS.names)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their file name, line number, raw text and rejection reason."""
        rejected_df = self._stored().filter(col("outcome") == "rejected")
        return rejected_df.select(
            "file_name", "line_no", "raw_text", col("status").alias("reason")
        )

    def _stored(self, first_load: int = 0) -> DataFrame:
        completed_loads = self._finished_loads()[first_load:]
        if not completed_loads:
            raise FileNotFoundError(
                f"no deliveries have been loaded into {self.work.root}"
            )
        return union_all(*(load.read("lines") for load in completed_loads))

    def _load_folder(self, load_id: int) -> Workspace:
        return self.work.section(f"load-{load_id:06d}")

    def _finished_loads(self) -> list[Workspace]:
        return list(
            takewhile(
                lambda load: load.finished("files"), map(self._load_folder, count())
            )
        )
