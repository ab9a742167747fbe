"""Test each per-card feature block against a pandas reference that shares no code or SQL with the jobs."""

import re
from functools import cache

import numpy as np
import pandas as pd
import pytest

from patronage.domain import DEFAULT_AS_OF, HOLIDAYS, PERIODS
from patronage.features import periods
from patronage.features.tables import PeriodState
from patronage.plans import card_blocks
from patronage.plans.common import get_model_features
from patronage.sources.tables import Tables
from tests.support import to_pandas, get_physical_plan, read_table

AS_OF = pd.Timestamp(DEFAULT_AS_OF)
FLAG_TO_INT = {"Y": 1, "N": 0}


@pytest.fixture(scope="module")
def features(spark, odd_dir, output_for):
    return get_model_features(spark, odd_dir, output_for(odd_dir), DEFAULT_AS_OF).work


def read_finite_table(folder: str, name: str) -> pd.DataFrame:
    return read_table(folder, name).to_pandas().replace([np.inf, -np.inf], np.nan)


def fill_nulls_with_mode(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df.fillna({name: df[name].mode()[0] for name in columns})


def with_date_features(df: pd.DataFrame) -> pd.DataFrame:
    purchase_dt = df.purchase_date.dt
    return df.assign(
        purchase_date=purchase_dt.normalize(),
        weekday=purchase_dt.weekday,
        purchase_hour=purchase_dt.hour,
        purchase_day=purchase_dt.day,
        purchase_month=purchase_dt.month,
        week_of_year=purchase_dt.isocalendar().week.astype(int),
        purchase_on_holiday=purchase_dt.date.isin(HOLIDAYS),
        age=(AS_OF - purchase_dt.normalize()).dt.days,
    )


@cache
def cleaned(folder: str, period: str) -> pd.DataFrame:
    df = with_date_features(
        read_finite_table(folder, f"{period}_transactions")
    ).replace({"installments": {-1: np.nan, 999: np.nan}})
    df = fill_nulls_with_mode(
        df, ["merchant_id", "category_2", "category_3", "installments"]
    )
    amount = df.purchase_amount.clip(upper=0.8)
    month_diff = df.age // 30 + df.month_lag
    return df.assign(
        authorized_flag=df.authorized_flag.map(FLAG_TO_INT),
        category_1=df.category_1.map(FLAG_TO_INT),
        is_weekend=df.weekday > 4,
        purchase_amount=amount,
        price=amount / (df.installments + 0.01),
        month_diff=month_diff,
        duration=amount * month_diff,
        amount_month_ratio=amount / month_diff.replace(0, np.nan),
    )


def load_combined_transactions(folder: str) -> pd.DataFrame:
    df = pd.concat(
        [read_finite_table(folder, f"{period}_transactions") for period in PERIODS],
        ignore_index=True,
    )
    return df[df.purchase_amount != df.purchase_amount.max()]


def with_one_hot_columns(df: pd.DataFrame, *columns: str) -> pd.DataFrame:
    """Add an indicator column for each numeric or title-case level, named in lowercase with no ``.0`` suffix."""
    for name in columns:
        for level in df[name].dropna().unique():
            if not isinstance(level, str) or level.istitle():
                df = df.assign(
                    **{f"{name}_{level}".lower().removesuffix(".0"): df[name] == level}
                )
    return df


def compute_feature_by_name(df: pd.DataFrame, name: str) -> pd.Series:
    """Compute the per-card feature named ``<column>_<statistic>``. Indicators for unseen levels default to 0."""
    column, statistic = name.rsplit("_", 1)
    return df.get(column, pd.Series(0, df.index)).groupby(df.card_id).agg(statistic)


def assert_block_matches(
    result: pd.DataFrame, expected: dict[str, pd.Series], feature_count: int
) -> None:
    assert len(expected) == feature_count
    for name, values in expected.items():
        expected_values = (
            values.reindex(result.card_id)
            .astype(float)
            .replace([np.inf, -np.inf], np.nan)
        )
        np.testing.assert_allclose(
            result[name].astype(float),
            expected_values,
            rtol=1e-7,
            atol=1e-7,
            err_msg=name,
        )


@pytest.mark.parametrize("period", PERIODS)
def test_date_context_and_spend_blocks(features, odd_dir, period):
    result = to_pandas(features.read("period_features")).query("period == @period")
    df = cleaned(odd_dir, period)
    max_age = compute_feature_by_name(df, "age_max")
    min_age = compute_feature_by_name(df, "age_min")
    custom_features = {
        "purchase_date_min_diff_now": max_age,
        "purchase_date_max_diff_now": min_age,
    }
    for name in periods.DATE_VALUED_FEATURES:
        assert (
            result[name].tolist()
            == compute_feature_by_name(df, name)[result.card_id].dt.date.tolist()
        )
    for name in periods.CONTEXT_FEATURES:
        category, statistic = name.rsplit("_", 1)
        custom_features[name] = (
            df.groupby(category)
            .purchase_amount.transform(statistic)
            .groupby(df.card_id)
            .mean()
        )
    simple_aggregates = set(periods.PERIOD_FEATURES) - {
        *custom_features,
        *periods.DATE_VALUED_FEATURES,
    }
    assert_block_matches(
        result,
        {name: compute_feature_by_name(df, name) for name in simple_aggregates}
        | custom_features,
        78,
    )


def test_lifecycle_comparisons_and_customer_value(features, odd_dir):
    result = to_pandas(features.read("unfilled")).query("card_set == 'train'")
    expected = {}
    months = (
        read_finite_table(odd_dir, "train_cards")
        .set_index("card_id")
        .first_active_month
    )
    well_formed = months.where(months.str.fullmatch(r"\d{4}-\d\d", na=False))
    activation_dates = pd.to_datetime(well_formed, format="%Y-%m", errors="coerce")
    tenure = (AS_OF - activation_dates.fillna(activation_dates.mode()[0])).dt.days
    historical_df, new_df = (cleaned(odd_dir, period) for period in PERIODS)
    for prefix, df in (("", historical_df), ("new_", new_df)):
        max_age, min_age, count = (
            compute_feature_by_name(df, f"age_{statistic}")
            for statistic in ("max", "min", "size")
        )
        expected |= {
            f"{prefix}purchase_date_diff": max_age - min_age,
            f"{prefix}purchase_date_average": (max_age - min_age) / count,
            f"{prefix}purchase_date_diff_now": min_age,
            f"{prefix}purchase_date_diff_now_min": max_age,
            f"{prefix}first_buy": tenure - max_age,
            f"{prefix}last_buy": tenure - min_age,
            f"{prefix}clv": count
            * compute_feature_by_name(df, "purchase_amount_sum")
            / compute_feature_by_name(df, "month_diff_mean"),
        }
    for name in result.columns[-27:-2]:
        column, statistic = name.rsplit("_", 1)
        default_statistic = {"card_id": "size", "month_diff": "mean"}.get(column, "sum")
        base_feature = f"{column}_{default_statistic if statistic in ('total', 'ratio') else statistic}"
        new_values = compute_feature_by_name(new_df, base_feature)
        historical_values = compute_feature_by_name(historical_df, base_feature)
        expected[name] = (
            new_values / historical_values
            if statistic == "ratio"
            else new_values + historical_values
        )
    assert_block_matches(result, expected, 39)


def test_calendar_mix(spark, odd_dir):
    result, df = to_pandas(
        card_blocks.card_calendar_mix(spark, odd_dir)
    ), with_date_features(load_combined_transactions(odd_dir))
    day_parts = ["Night", "Morning", "Afternoon", "Evening", "Night"]
    df = df.assign(
        is_weekend=df.weekday > 3,
        purchase_month=df.purchase_date.dt.month_name(),
        purchase_time=pd.cut(
            df.purchase_hour, [-1, 3, 11, 16, 21, 23], labels=day_parts, ordered=False
        ),
        purchase_month_time=pd.cut(
            df.purchase_day, [0, 10, 20, 31], labels=["Early", "Mid", "End"]
        ),
    )
    df = with_one_hot_columns(
        df, "weekday", "purchase_month", "purchase_time", "purchase_month_time"
    )
    max_age = compute_feature_by_name(df, "age_max")
    min_age = compute_feature_by_name(df, "age_min")
    age_features = {
        "purchase_date_ptp": max_age - min_age,
        "purchase_date_min": max_age,
        "purchase_date_max": min_age,
    }
    assert_block_matches(
        result,
        {name: compute_feature_by_name(df, name) for name in result.columns[1:-3]}
        | age_features,
        59,
    )


def test_transaction_mix(spark, odd_dir):
    result, df = to_pandas(
        card_blocks.card_transaction_mix(spark, odd_dir)
    ), load_combined_transactions(odd_dir)
    df = df.assign(
        authorized_flag=df.authorized_flag == "Y", category_1=df.category_1 == "Y"
    )
    df = with_one_hot_columns(df, "category_2", "category_3")
    assert_block_matches(
        result,
        {name: compute_feature_by_name(df, name) for name in result.columns[1:]},
        40,
    )


def test_merchant_blocks(spark, odd_dir):
    merchants_df = read_finite_table(odd_dir, "merchants")
    joined_df = load_combined_transactions(odd_dir)[["card_id", "merchant_id"]].merge(
        merchants_df, "left", "merchant_id"
    )
    joined_df = fill_nulls_with_mode(
        joined_df.fillna(joined_df.filter(like="avg_").mean()), merchants_df.columns
    )
    joined_df = joined_df.assign(
        category_1=joined_df.category_1.map(FLAG_TO_INT),
        category_4=joined_df.category_4.map(FLAG_TO_INT),
    )
    joined_df = with_one_hot_columns(
        joined_df, *merchants_df.filter(regex="category_2|range|active")
    )
    indicators_df = to_pandas(card_blocks.card_merchant_indicators(spark, odd_dir))
    indicators_df = indicators_df.pivot(
        index="card_id", columns="feature", values="value"
    ).reset_index()
    for result, feature_count in (
        (to_pandas(card_blocks.card_merchant_measures(spark, odd_dir)), 28),
        (indicators_df, 115),
    ):
        assert_block_matches(
            result,
            {
                name: compute_feature_by_name(joined_df, name.partition("_")[2])
                for name in result.columns[1:]
            },
            feature_count,
        )


def test_period_aggregation_scans_and_shuffles_transactions_once(
    spark, small_dir, features
):
    state = PeriodState.load(features.section("state"))
    plan = get_physical_plan(
        state.features(Tables(spark, small_dir).periods(), DEFAULT_AS_OF)
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert plan.count("FileScan") == len(PERIODS) and "SortMergeJoin" not in plan
    assert shuffle_keys == ["period, card_id", "period, card_id, _piece"]


def test_period_aggregation_uses_hash_as_first_sort_key(spark, odd_dir, features):
    state = PeriodState.load(features.section("state"))
    plan = get_physical_plan(
        state.features(Tables(spark, odd_dir).periods(), DEFAULT_AS_OF)
    )
    (first_sort_key,) = re.findall(r"Sort \[(\S+) .*_piece", plan)
    assert re.search(
        rf"xxhash64\(period#\d+, card_id#\d+, 42\) AS {first_sort_key}", plan
    )
