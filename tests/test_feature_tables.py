import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from patronage.domain import DEFAULT_AS_OF, PERIODS, SCORING
from patronage.features.tables import FeatureState, FeatureTable, PeriodState
from patronage.operators.columns import MissingColumnsError
from patronage.plans import feature_tables
from patronage.plans.common import get_model_features
from patronage.session import CODEGEN_MAX_FIELDS_SETTING
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from patronage.sql_definitions import sql_definition
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    make_purchase,
    read_table,
    run_sql,
    spark_settings,
    write_table,
)


@pytest.fixture
def table(spark, odd_dir, output_for):
    return get_model_features(spark, odd_dir, output_for(odd_dir), DEFAULT_AS_OF)


@pytest.fixture
def displaced_by_hand(table, odd_dir):
    long_df = (
        run_sql(sql_definition("feature_table_v2"), odd_dir)
        .to_pandas()
        .query("card_set == 'train'")
    )
    wide_df = long_df.pivot(index="card_id", columns="feature", values="value")[
        table.features
    ]
    correlations = (
        wide_df.loc[:, wide_df.max() - wide_df.min() >= 1e-9]
        .corr()
        .reindex(wide_df.columns, columns=wide_df.columns)
    )
    correlated_with = {}
    for name in table.features:
        selected_features = (
            other
            for other, correlated_feature in correlated_with.items()
            if correlated_feature is None
        )
        correlated_with[name] = next(
            (
                other
                for other in selected_features
                if correlations.at[name, other] >= 0.85
            ),
            None,
        )
    return correlated_with


def test_feature_blocks_have_fixed_order(table):
    block_starts = {
        0: "feature_1",
        22: "transactions_is_weekend_sum",
        53: "new_transactions_is_weekend_sum",
        84: "category_2_mean",
        92: "new_category_2_mean",
        100: "transactions_authorized_flag_sum",
        141: "new_transactions_authorized_flag_sum",
        182: "purchase_date_diff",
        194: "card_id_total",
        219: "clv",
    }
    assert len(table.features) == 221
    assert {index: table.features[index] for index in block_starts} == block_starts


def test_restart_rebuilds_only_incomplete_stage(spark, table, odd_dir, output_for):
    def get_marker_path(stage: str) -> Path:
        return Path(table.work.path(stage, "_stage.json"))

    original_rows = table.rows.toArrow()
    original_mtime = get_marker_path("period_features").stat().st_mtime_ns
    get_marker_path("unfilled").unlink()
    restarted = get_model_features(spark, odd_dir, output_for(odd_dir), DEFAULT_AS_OF)
    assert (
        get_marker_path("unfilled").exists()
        and get_marker_path("period_features").stat().st_mtime_ns == original_mtime
    )
    assert_same_rows(restarted.rows, original_rows)


def test_saved_state_reproduces_features_for_card_subset(spark, table, odd_dir):
    in_subset = col("card_id").isin("card_busy", "card_6", "card_9", "card_129")
    reader = Tables(spark, odd_dir)
    state = FeatureState.load(table.work.section("state"))
    subset_transactions = {
        period: df.where(in_subset) for period, df in reader.periods().items()
    }
    subset_df = state.features(
        reader.cards([SCORING]).where(in_subset),
        state.periods.features(subset_transactions, state.as_of),
    )
    assert_same_rows(
        subset_df, table.rows.where(in_subset & (col("card_set") == SCORING))
    )


def test_all_null_features_stay_null_and_are_reported(spark, odd_dir, tmp_path):
    for name in ("train_cards", "scoring_cards", "historical_transactions"):
        write_table(tmp_path, name, read_table(odd_dir, name))
    write_table(tmp_path, "new_transactions", [])
    table = get_model_features(spark, str(tmp_path), None, dt.date(2019, 1, 1))
    df = to_pandas(table.rows)[table.features]
    null_features = table.work.load("report")["features_with_nulls"]
    assert "new_clv" in null_features and "clv" not in null_features
    assert null_features == list(df.columns[df.isna().any()])
    assert df.purchase_date_diff_now.min() > 200


def test_gap_report_lists_imputed_card_counts_and_fill_values(
    spark, odd_dir, output_for, table
):
    report = to_pandas(
        feature_tables.feature_gap_report(spark, odd_dir, output_for(odd_dir))
    )
    new_clv_report = (
        report[report.feature == "new_clv"].set_index("card_set").sort_index()
    )
    clv_df = run_sql(sql_definition("customer_value"), odd_dir).to_pandas()
    assert (
        new_clv_report.gaps.to_dict()
        == clv_df.new_clv.isna().groupby(clv_df.card_set).sum().to_dict()
    )
    imputed_df = to_pandas(table.rows).merge(
        clv_df[clv_df.new_clv.isna()][["card_set", "card_id"]]
    )
    assert set(imputed_df.new_clv) == set(new_clv_report.fill_value)
    assert "quarter_first_active_month" not in set(report.feature)


def test_period_aggregation_uses_codegen_unless_session_overrides_max_fields(
    spark, tmp_path
):
    for period in PERIODS:
        write_table(
            tmp_path,
            f"{period}_transactions",
            [make_purchase(), make_purchase(city_id=350, merchant_category_id=900)],
        )
    transactions = Tables(spark, str(tmp_path)).periods()
    state = PeriodState.learn(transactions, Workspace.open(spark, tmp_path / "state"))
    with spark_settings(spark, {CODEGEN_MAX_FIELDS_SETTING: "7"}):
        state.features(transactions, DEFAULT_AS_OF)
        assert spark.conf.get(CODEGEN_MAX_FIELDS_SETTING) == "7"
        spark.conf.unset(CODEGEN_MAX_FIELDS_SETTING)
        features_df = state.features(transactions, DEFAULT_AS_OF)
        features_df.collect()
    partial_agg_line = next(
        line
        for line in get_physical_plan(features_df).splitlines()
        if "partial_bit_or" in line
    )
    assert "*(" in partial_agg_line.split("HashAggregate")[0]
