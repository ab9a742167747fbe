"""Tests for reuse and invalidation of workspaces, snapshots and the totals table across restarts."""

import datetime as dt
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from patronage.operators.columns import MissingColumnsError
from patronage.plans.totals import monthly_batches, totals_table, upsert_card_totals
from patronage.session import MAX_FILE_WRITERS_SETTING
from patronage.sources import files
from patronage.sources.snapshots import SnapshotTable
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from patronage.sql_definitions import sql_definition
from tests.support import (
    assert_same_rows,
    column,
    make_purchase,
    run_sql,
    spark_settings,
    write_table,
)


def never():
    raise AssertionError("a finished step ran again")


def inject_failure(df):
    return df.filter(
        when(col("id") >= 0, raise_error(lit("executor lost"))).otherwise(True)
    )


def test_workspace_defaults_to_session_checkpoint_dir(spark, tmp_path):
    files.get_checkpoint_dir(spark)
    with spark_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_settings(spark, {files.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            assert Workspace.open(spark).root.startswith(str(tmp_path))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_DIR_SETTING):
        files.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "features").write_text("somebody's notes")
    with pytest.raises(FileExistsError, match="holds other files"):
        Workspace.open(spark, tmp_path)


def test_stages_are_reused_only_for_the_same_inputs(spark, tmp_path):
    workspace = Workspace.open(spark, tmp_path)
    workspace.section("job", "monday").stage("rows", lambda: spark.range(2))
    workspace.section("job", "monday").remember("value", lambda: 1)
    assert workspace.section("job", "monday").stage("rows", never).count() == 2
    assert workspace.section("job", "monday").remember("value", never) == 1
    assert (
        workspace.section("job", "tuesday")
        .stage("rows", lambda: spark.range(3))
        .count()
        == 3
    )
    assert workspace.section("job", "tuesday").remember("value", lambda: 2) == 2


def test_interrupted_stage_is_recomputed(spark, tmp_path):
    workspace = Workspace.open(spark, tmp_path)
    with pytest.raises(Exception, match="executor lost"):
        workspace.stage("rows", lambda: inject_failure(spark.range(5)))
    with pytest.raises(FileNotFoundError):
        workspace.read("rows")
    assert workspace.stage("rows", lambda: spark.range(5)).count() == 5
    (tmp_path / "value.json").write_text('{"fingerprint": ')
    assert workspace.remember("value", lambda: 3) == 3


def test_stage_is_invalidated_before_rebuild(spark, tmp_path):
    workspace = Workspace.open(spark, tmp_path)
    workspace.section("job", "monday").stage("rows", lambda: spark.range(2))
    with pytest.raises(ZeroDivisionError):
        workspace.section("job", "tuesday").stage("rows", lambda: 1 / 0)
    assert not workspace.section("job", "monday").finished("rows")


def test_signature_changes_when_file_is_added_to_table(spark, tmp_path):
    reader = Tables(spark, str(tmp_path))
    write_table(tmp_path, "new_transactions", [make_purchase()], "first")
    original_signature = reader.signature("new_transactions")
    assert reader.signature("new_transactions") == original_signature
    write_table(tmp_path, "new_transactions", [make_purchase()], "second")
    assert reader.signature("new_transactions") != original_signature


@pytest.mark.parametrize("rewritten", "abc")
def test_signature_changes_when_any_file_is_rewritten_at_the_same_size(
    spark, tmp_path, rewritten
):
    for name in "abc":
        (tmp_path / name).write_text("old")
        os.utime(tmp_path / name, (0, 0))
    original_signature = files.signature(spark, str(tmp_path))
    (tmp_path / rewritten).write_text("new")
    assert files.signature(spark, str(tmp_path)) != original_signature


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).select(lit("new").alias("period"), "id")
    stored_df = Workspace.open(spark, tmp_path).write("rows", empty_df, ["period"])
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_reader_raises_on_missing_columns_or_table(spark, tmp_path):
    spark.range(1).select(lit("a").alias("card_id")).write.parquet(
        str(tmp_path / "train_cards.parquet")
    )
    with pytest.raises(MissingColumnsError, match="first_active_month.*target"):
        Tables(spark, str(tmp_path)).read("train_cards")
    with pytest.raises(FileNotFoundError, match="merchants"):
        Tables(spark, str(tmp_path)).read("merchants")


def test_snapshot_updates_are_idempotent_and_recover_from_failure(spark, tmp_path):
    def open_table():
        return SnapshotTable(
            spark,
            str(tmp_path),
            spark.range(0).schema,
            lambda older_df, newer_df: older_df.union(newer_df),
        )

    assert open_table().update("a/1", spark.range(1))
    (first_run_dir,) = tmp_path.glob("part-*")
    with pytest.raises(Exception, match="executor lost"):
        open_table().update("b", inject_failure(spark.range(1)))
    table = open_table()
    assert (table.applied_batches(), column(table.read(), "id")) == (["a/1"], [0])
    assert not table.update("a/1", spark.range(9))
    for batch_id in (1, 2, 3):
        table.update(str(batch_id), spark.range(batch_id, batch_id + 1))
    assert sorted(column(open_table().read(), "id")) == [0, 1, 2, 3]
    assert len(list(tmp_path.glob("part-*/_SUCCESS"))) <= 4
    assert first_run_dir.exists()


def test_small_batches_do_not_rewrite_large_base(spark, tmp_path):
    table = SnapshotTable(
        spark,
        str(tmp_path),
        spark.range(0).schema,
        lambda older_df, newer_df: older_df.union(newer_df),
    )
    table.update("base", spark.range(50_000))
    (base_dir,) = tmp_path.glob("part-*")
    for batch_id in range(3):
        table.update(str(batch_id), spark.range(1))
    assert base_dir.exists() and table.read().count() == 50_003
    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert (
        table.applied_batches() == ["base", "0", "1", "2"]
        and table.read().count() == 50_003
    )


def test_totals_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    timestamps = [
        dt.datetime(2018, 2, 28, 23, 59, 59),
        dt.datetime(2018, 3, 1),
        dt.datetime(2017, 12, 31),
    ]
    write_table(
        tmp_path,
        "historical_transactions",
        [make_purchase(), make_purchase(card_id="old", installments=None)],
    )
    new_purchases = [
        make_purchase(card_id=card, purchase_date=ts)
        for card in ("card", "card", "young")
        for ts in timestamps
    ]
    write_table(tmp_path, "new_transactions", new_purchases)
    workspace = Workspace.open(spark, tmp_path / "out")
    batches = monthly_batches(Tables(spark, str(tmp_path)), workspace)
    assert [name.split()[0] for name in batches] == [
        "2017-12-01",
        "2018-02-01",
        "2018-03-01",
    ]
    last_batch = batches.popitem()
    assert totals_table(workspace).update(*last_batch)
    assert not totals_table(workspace).update(*last_batch)
    totals_df = upsert_card_totals(spark, str(tmp_path), workspace.root)
    assert_same_rows(totals_df, run_sql(sql_definition("upsert_card_totals"), tmp_path))


def test_totals_include_late_arriving_rows_and_ignore_redelivery(spark, tmp_path):
    def verify_upsert_and_count_commits() -> int:
        totals_df = upsert_card_totals(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(
            totals_df, run_sql(sql_definition("upsert_card_totals"), tmp_path)
        )
        return len(list(tmp_path.glob("out/card_totals/commits/*.json")))

    march = dt.datetime(2018, 3, 9)
    april = dt.datetime(2018, 4, 2)
    write_table(tmp_path, "historical_transactions", [make_purchase()])
    write_table(
        tmp_path, "new_transactions", [make_purchase(purchase_date=march)], "first"
    )
    verify_upsert_and_count_commits()
    history_mtime_ns = (tmp_path / "out/history/totals/_SUCCESS").stat().st_mtime_ns

    late_purchases = [
        make_purchase(purchase_date=march),
        make_purchase(card_id="young", purchase_date=march),
    ]
    write_table(tmp_path, "new_transactions", late_purchases, "late")
    commit_count = verify_upsert_and_count_commits()
    write_table(tmp_path, "new_transactions", late_purchases[::-1], "late")
    assert verify_upsert_and_count_commits() == commit_count
    write_table(
        tmp_path, "new_transactions", [make_purchase(purchase_date=april)], "next"
    )
    assert verify_upsert_and_count_commits() > commit_count
    assert (
        len(totals_table(Workspace.open(spark, tmp_path / "out")).applied_batches())
        == 3
    )
    assert (
        tmp_path / "out/history/totals/_SUCCESS"
    ).stat().st_mtime_ns == history_mtime_ns


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    Workspace.open(spark, tmp_path).write("rows", spark.range(100, numPartitions=1))
    (parquet_file,) = tmp_path.glob("rows/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"


def test_partitioned_writes_use_concurrent_file_writers_instead_of_sort(
    spark, tmp_path
):
    df = spark.range(100, numPartitions=1).selectExpr(
        "concat('part_', id % 7) AS part", "id"
    )
    with spark_settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}):
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)
        stored_df = Workspace.open(spark, tmp_path).write("rows", df, ["part"])
        assert 2 < int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) < 7
    assert_same_rows(stored_df, df)


def test_wide_snapshots_are_written_without_dictionary_encoding(spark, tmp_path):
    df = spark.range(100, numPartitions=1).selectExpr(
        *(f"id % 2 AS feature_{index}" for index in range(60))
    )
    SnapshotTable(
        spark, str(tmp_path), df.schema, lambda older_df, newer_df: newer_df
    ).update("first", df)
    (parquet_file,) = tmp_path.glob("part-*/*.parquet")
    assert not pq.read_metadata(parquet_file).row_group(0).column(0).has_dictionary_page
