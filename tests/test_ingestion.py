"""Tests for CSV loading, raw file ingestion and numeric downcasting. All malformed lines are synthetic."""

import csv
import datetime as dt
import math
import re

import pytest
from pyspark.sql.types import StructType

from patronage.operators.columns import (
    MissingColumnsError,
    create_local_df,
    nullify_non_finite,
)
from patronage.plans import ingestion
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.deliveries import DeliveryStore, parse_deliveries
from patronage.sources.schemas import TRANSACTION_FILES, TRANSACTIONS
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from tests.support import assert_same_rows, to_pandas, read_table

HEADER = "card_id,month_lag,purchase_date,purchase_amount"
NOON_TIMESTAMP = "2018-01-15 12:00:00"


def test_csv_round_trip_preserves_source_tables(spark, odd_dir, tmp_path):
    sources = Tables(spark, odd_dir).sources()
    for name, df in sources.items():
        write_csv(df.select(*reversed(df.columns)), str(tmp_path / f"{name}.csv"))
    Workspace.open(spark, tmp_path / "out").section("typed").write(
        "merchants.parquet", spark.range(1)
    )
    report = to_pandas(
        ingestion.load_source_csv(
            spark, str(tmp_path), str(tmp_path / "out"), multi_line=True
        )
    )

    for name, df in sources.items():
        expected_df = nullify_non_finite(df).replace("", None)
        assert_same_rows(
            Tables(spark, str(tmp_path / "out/typed")).read(name),
            expected_df,
            tolerance=0,
        )
        expected_pdf = to_pandas(expected_df)
        column_stats = report[report.table_name == name].set_index("column_name")
        assert column_stats.data_type.to_dict() == dict(df.dtypes)
        assert set(column_stats.row_count) == {len(expected_pdf)}
        assert column_stats.null_count.to_dict() == expected_pdf.isna().sum().to_dict()
        assert column_stats.distinct_count.to_dict() == expected_pdf.nunique().to_dict()


@pytest.mark.parametrize(
    "line_breaks", [[], ["a\nb", "a\rb", "a\r\nb", "\n", 'a"\n"b']]
)
def test_csv_round_trip_preserves_special_characters_and_extreme_numbers(
    spark, tmp_path, line_breaks
):
    texts = [" ", "\t", " a ", '"', '""', '"a"', 'a"', ",", "\\", 'a\\"', "\\N"]
    texts += ["null", "#a", "\0a", "\ufeffa", "\u2028"]
    timestamp = dt.datetime(2017, 10, 15, 0, 30, 0, 123456)
    rows = [
        (text, text, -(2**63), 5e-324, 0.1 + 0.2, timestamp)
        for text in texts + line_breaks
    ]
    df = create_local_df(
        spark,
        rows,
        "a string, b string, n bigint, tiny double, sum double, at timestamp_ntz",
    )
    write_csv(df.coalesce(1), str(tmp_path / "rows"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "rows"), df.schema, bool(line_breaks)),
        df,
        tolerance=0,
    )


def test_read_csv_matches_columns_by_name_and_skips_index_column(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(',size,name\n0,3," a, ""b"""\n1,,#c\n')
    expected = [(' a, "b"', 3), ("#c", None)]
    assert (
        read_csv(
            spark, str(path), StructType.fromDDL("name string, size int")
        ).collect()
        == expected
    )
    assert read_csv(spark, str(path)).dtypes == [("size", "int"), ("name", "string")]


def test_read_csv_raises_descriptive_errors(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("size\n3\nthree\n")
    with pytest.raises(MissingColumnsError, match="lacks the columns name"):
        read_csv(spark, str(path), StructType.fromDDL("name string, size int"))
    with pytest.raises(Exception, match="column size needs int values but holds three"):
        read_csv(spark, str(path), StructType.fromDDL("size int")).collect()


def test_parse_deliveries_assigns_first_matching_status(spark):
    status_by_line = {
        f"a,0,{NOON_TIMESTAMP},nan": "ok",
        f'"a,""b","-1","{NOON_TIMESTAMP}",""': "ok",
        f"a,0,{NOON_TIMESTAMP}": "bad_shape",
        f"a,0,{NOON_TIMESTAMP},1,2": "bad_shape",
        f'"a,0,{NOON_TIMESTAMP},1': "bad_shape",
        " ": "bad_shape",
        f",x,{NOON_TIMESTAMP},1": "bad_value",
        "a,0,2018-02-30 12:00:00,1": "bad_value",
        f'"",0,{NOON_TIMESTAMP},1': "missing_required",
    }
    deliveries = [
        ("mixed", "\r\n".join([HEADER, "", *status_by_line])),
        ("twice", f"card_id,{HEADER}\nfirst,second,0,{NOON_TIMESTAMP},1\n"),
        ("no_lag", f"card_id,purchase_date\na,{NOON_TIMESTAMP}"),
        ("header_only", HEADER),
        ("empty", ""),
        ("absent", None),
    ]
    parsed = parse_deliveries(
        create_local_df(spark, deliveries, TRANSACTION_FILES)
    ).collect()
    rows = {(row.file_name, row.line_no): row for row in parsed}
    assert len(rows) == len(status_by_line) + 2
    assert [
        rows["mixed", line_no].status for line_no in range(3, 3 + len(status_by_line))
    ] == list(status_by_line.values())
    assert (
        rows["mixed", 4].card_id,
        rows["mixed", 4].month_lag,
        rows["twice", 2].card_id,
    ) == ('a,"b', -1, "first")
    assert (rows["no_lag", 2].status, rows["no_lag", 2].card_id) == (
        "missing_required",
        None,
    )


def reference_parse_line(header: list[str], line: str) -> tuple:
    fields = next(csv.reader([line]))
    null_values = (None,) * len(TRANSACTIONS)
    if len(fields) != len(header):
        return "bad_shape", *null_values
    values = {}
    for field in TRANSACTIONS:
        text = fields[header.index(field.name)] if field.name in header else ""
        dtype = field.dataType.simpleString()
        try:
            if not text or dtype == "string":
                values[field.name] = text or None
            elif dtype == "double":
                values[field.name] = float(text) if math.isfinite(float(text)) else None
            elif dtype == "timestamp_ntz":
                values[field.name] = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            else:
                values[field.name] = int(text)
                int(text).to_bytes(4 if dtype == "int" else 8, "big", signed=True)
        except (ValueError, OverflowError):
            return "bad_value", *null_values
    if None in (values["card_id"], values["month_lag"], values["purchase_date"]):
        return "missing_required", *null_values
    return "ok", *values.values()


def test_ingested_deliveries_match_reference_parser(spark, medium_dir):
    expected = []
    for delivery in read_table(medium_dir, "transaction_files").to_pylist():
        header_line, *lines = re.split(r"\r?\n", delivery["content"] or "")
        header = next(csv.reader([header_line]))
        expected += [
            (delivery["file_name"], line_no, *reference_parse_line(header, line))
            for line_no, line in enumerate(lines, start=2)
            if line
        ]
    ingested_df = ingestion.ingest_transaction_files(spark, medium_dir)
    assert_same_rows(
        ingested_df, create_local_df(spark, expected, ingested_df.schema), tolerance=0
    )


def test_file_loading_is_idempotent(spark, tmp_path):
    first = ("first", f"{HEADER}\na,0,{NOON_TIMESTAMP},1\njunk")
    second = ("second", f"{HEADER}\na,0,{NOON_TIMESTAMP},1")
    for deliveries in ([first], [first], [first, second]):
        store = DeliveryStore(Workspace.open(spark, tmp_path))
        store.load(create_local_df(spark, deliveries, TRANSACTION_FILES))
    assert (store.accepted().count(), store.accepted().schema) == (2, TRANSACTIONS)
    assert store.rejected().collect() == [("first", 3, "junk", "bad_shape")]


def test_numeric_downcasting_preserves_rows(spark, odd_dir, tmp_path):
    report = ingestion.compact_numeric_types(
        spark, odd_dir, str(tmp_path), narrow_doubles=False
    )
    historical_stats = {
        row.column_name: row[2:]
        for row in report.collect()
        if row.table_name == "historical_transactions"
    }
    assert historical_stats["month_lag"] == ("int", -13.0, 0.0, "tinyint")
    assert historical_stats["installments"] == ("int", -1.0, 999.0, "smallint")
    assert historical_stats["category_2"] == ("double", 1.0, 7.0, "double")
    assert (
        str(
            read_table(tmp_path / "compact", "historical_transactions")[
                "month_lag"
            ].type
        )
        == "int8"
    )
    for name, df in Tables(spark, str(tmp_path / "compact")).sources().items():
        assert_same_rows(df, Tables(spark, odd_dir).read(name), tolerance=0)
