"""Tests that joins, ranks and quantiles are exact on skewed data, where one key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)
from patronage.operators import joins, ordering, quantiles
from patronage.operators.aggregate import aggregate_by_spec
from patronage.operators.columns import create_local_df
from patronage.operators.moments import moments
from tests.support import (
    assert_same_rows,
    column,
    to_pandas,
    get_physical_plan,
    spark_settings,
)


def make_skewed_df(spark, num_rows, num_keys, hot_key, value_column):
    key = when(col("id") % 3 == 0, hot_key).when(
        col("id") % 50 != 1, col("id") % num_keys
    )
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias(value_column)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_on_the_right", [0, 7])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how, hot_on_the_right):
    left_df = make_skewed_df(spark, 900, 200, 0, "a")
    right_df = make_skewed_df(spark, 120, 100, hot_on_the_right, "b")
    assert_same_rows(
        joins.salted_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, no_broadcast, many_partitions
):
    facts_df = make_skewed_df(spark, 24_000, 1000, 0, "a").select("key")
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    partition_sizes = column(
        joins.lookup_join(facts_df, lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 4


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    facts_df = spark.range(50).withColumnRenamed("id", "key")
    lookup_df = facts_df.withColumn("text", repeat(lit("x"), 1000))
    assert 50_000 < joins.measure_size_bytes(lookup_df) < 52_000
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(facts_df, lookup_df, ["key"])
    )
    with spark_settings(
        spark,
        {
            joins.BROADCAST_BYTES_SETTING: "50000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "SortMergeJoin" in get_physical_plan(
            joins.lookup_join(facts_df, lookup_df, ["key"])
        )


def test_broadcast_threshold_applies_to_local_dataframes(spark):
    lookup_df = create_local_df(
        spark, [(key, "x" * 1000) for key in range(50)], "key int, text string"
    )
    assert joins.fits_broadcast(lookup_df)
    with spark_settings(spark, {joins.BROADCAST_BYTES_SETTING: "50000"}):
        assert not joins.fits_broadcast(lookup_df)


def test_lookups_and_statistics_are_computed_once(spark, no_broadcast):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    lookup_df = spark.range(2000, numPartitions=2).mapInArrow(count_rows, "id bigint")
    assert (
        joins.lookup_join(spark.range(3000), lookup_df, ["id"], "inner").count()
        == joins.materialize(lookup_df).count()
    )
    assert rows_computed.value == 2 * 2000


def test_salted_join_prunes_unused_columns(spark, tmp_path, no_broadcast):
    make_skewed_df(spark, 900, 200, 0, "unused").write.parquet(str(tmp_path / "facts"))
    joined_df = joins.salted_join(
        spark.read.parquet(str(tmp_path / "facts")),
        make_skewed_df(spark, 90, 99, 0, "b"),
        ["key"],
    )
    assert "unused" not in get_physical_plan(joined_df.select("b")).replace(
        str(tmp_path), ""
    )


def test_aggregation_distributes_hot_key_and_keeps_distinct_counts_exact(
    spark, many_partitions
):
    facts_df = make_skewed_df(spark, 48_000, 1000, 0, "row").withColumn(
        "shop", (col("row") % 2999).cast("string")
    )
    spec = {
        "shop": ["size", "nunique"],
        "task": [("spread", lambda task: f"bit_count(bit_or(shiftleft(1, {task})))")],
    }
    result_df = aggregate_by_spec(
        facts_df,
        ["key"],
        spec,
        derive=lambda df: df.withColumn("task", spark_partition_id()),
    )
    expected_df = (
        facts_df.dropna()
        .groupBy("key")
        .agg(count("*").alias("shop_size"), count_distinct("shop"))
    )
    assert sorted(row[:3] for row in result_df.collect()) == sorted(
        expected_df.collect()
    )
    assert dict(result_df.select("key", "task_spread").collect())[0] >= 6


def test_moments_are_merged_across_all_partitions(spark, many_partitions):
    merged = moments(spark.range(700, numPartitions=70), ["id"])
    assert (merged.count, *merged.mean) == pytest.approx((700, 349.5))


def test_materialize_collects_only_small_dataframes(spark):
    assert joins.materialize(spark.range(10)).isLocal()
    large_df = joins.materialize(spark.range(5000))
    assert not large_df.isLocal()
    assert large_df.count() == 5000


def test_running_totals_continue_across_partitions(spark, many_partitions):
    df = make_skewed_df(spark, 600, 4, 9, "amount")
    result_pdf = to_pandas(
        ordering.running_totals(
            df, [desc("amount")], {"so_far": col("amount")}, ["key"]
        )
    )
    groups = (
        result_pdf.sort_values("amount", ascending=False)
        .groupby("key", dropna=False)
        .amount
    )
    assert len(result_pdf) == 600
    assert (result_pdf.so_far == groups.cumsum().sort_index()).all()
    assert (result_pdf.so_far_total == groups.transform("sum").sort_index()).all()


def test_row_numbering_avoids_single_partition_shuffle(spark, many_partitions):
    numbered_df = ordering.with_row_number(
        make_skewed_df(spark, 600, 4, 9, "id"), [desc("key"), "id"]
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    sorted_pdf = to_pandas(numbered_df).sort_values(
        ["key", "id"], ascending=[False, True]
    )
    assert sorted_pdf.place.tolist() == list(range(1, 601))


def test_percentiles_match_numpy_despite_heavy_ties(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "tied": [*rng.normal(size=200), *[0.25] * 100],
        "single": [3.0],
        "four": [1.0, 2.0, 4.0, 10.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("four", None),
        ("none", None),
    ]
    percents = [0.0, 10.0, 33.3, 50.0, 90.0, 100.0]
    actual = quantiles.percentiles(
        create_local_df(spark, rows, "name string, x double"), "x", percents, ["name"]
    ).collect()
    expected = {
        (name, p): np.percentile(values, p)
        for name, values in groups.items()
        for p in percents
    }
    assert {(row.name, row.percent): row.value for row in actual} == pytest.approx(
        expected
    )


def test_box_statistics(spark):
    df = create_local_df(
        spark,
        [(None, value) for value in (-33.0, 1.0, 2.0, 3.0, 4.0)],
        "level int, x double",
    )
    assert quantiles.box_statistics(df, "x", ["level"]).collect() == [
        (None, 5, 1.0, 2.0, 3.0, 1.0, 4.0, 1)
    ]


@pytest.mark.parametrize(
    ("limit", "fewest", "most"), [(10**6, 0, 0), (12_800, 1, 1_000), (0, 9_000, 9_000)]
)
def test_bitmap_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, limit, fewest, most
):
    facts_df = spark.range(10_000).selectExpr("int(id) AS key")
    keys_df = spark.range(1_001).selectExpr("nullif(id, 1000) AS key")
    with spark_settings(spark, {joins.BROADCAST_BYTES_SETTING: str(limit)}):
        retained_keys = column(
            joins.prefilter_by_key_bitmap(facts_df, keys_df.union(keys_df)), "key"
        )
    assert (
        sorted(retained_keys)[:1_000] == list(range(1_000))
        and fewest <= len(retained_keys) - 1_000 <= most
    )
