"""Build the wide feature tables as restartable stages.

Training and scoring share the same code. All fitted state is saved in one ``state`` folder,
which ``FeatureState.load`` can read later to compute a card's features without refitting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.concurrency import run_concurrently
from patronage.domain import CARD_KEY, LABEL_COLUMNS, PERIODS, SCORING, TRAIN
from patronage.features import derived, merchants, periods, pooled
from patronage.features.cards import (
    FIRST_ACTIVE_MONTH_COLUMN,
    CardEncoder,
    one_hot_encode_cards,
)
from patronage.features.cleaning import (
    clean_periods,
    fit_period_fill_values,
    drop_outlier_amount,
)
from patronage.functions.dates import epoch_seconds
from patronage.operators.columns import align_columns, select_finite_doubles, to_long
from patronage.operators.correlation import REDUNDANCY_THRESHOLD, CorrelationMatrix
from patronage.operators.impute import FillValues, fill_nulls
from patronage.operators.joins import left_join_blocks, prefilter_by_key_bitmap
from patronage.operators.wide_modes import compute_wide_modes
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace

# Feature values are rounded to this many decimals when computing the mode for imputation.
FILL_DECIMALS = 9

# Entries in a feature table's folder: the rows before imputation, the fitted state, and the fill values in that state.
UNFILLED = "unfilled"
STATE = "state"
FEATURE_FILLS = "feature_fills"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with one row per card (key, labels and numeric features) and the workspace that stores it."""

    rows: DataFrame
    work: Workspace

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (*CARD_KEY, *LABEL_COLUMNS)
        ]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("card_set") == TRAIN)

    def to_long(self) -> DataFrame:
        """Unpivot to one row per card and feature."""
        labels = [name for name in LABEL_COLUMNS if name in self.rows.columns]
        long_df = to_long(self.rows, [*CARD_KEY, *labels], self.features)
        return long_df.select(*CARD_KEY, "feature", "value", *labels)

    def pruned(self, threshold: float = REDUNDANCY_THRESHOLD) -> FeatureTable:
        """Drop features that are highly correlated with an earlier feature on the training set."""

        def select_features() -> list[str]:
            redundant = CorrelationMatrix.of(self.train, self.features).displaced_by(
                self.features, threshold
            )
            return [name for name in self.features if name not in redundant]

        workspace = self.work.section("selected", threshold)
        selected = workspace.remember("kept_features", select_features)
        return FeatureTable(
            align_columns(
                self.rows, [*CARD_KEY, *LABEL_COLUMNS, *selected], "the feature table"
            ),
            workspace,
        )

    def stored(self) -> FeatureTable:
        """Materialize the table to the partitions ``table/card_set=train`` and ``table/card_set=scoring``."""
        return FeatureTable(
            self.work.stage("table", lambda: self.rows, ["card_set"]), self.work
        )


@dataclass(frozen=True)
class PeriodState:
    """State fitted on transactions: each period's fill values and category statistics."""

    fills: Mapping[str, FillValues]
    category_amounts: DataFrame

    @classmethod
    def learn(
        cls, transactions: Mapping[str, DataFrame], workspace: Workspace
    ) -> PeriodState:
        """Fit on the raw transactions of each period and save the result in ``workspace``."""
        fill_values = workspace.remember(
            "transaction_fills", lambda: fit_period_fill_values(transactions)
        )
        amounts_df = workspace.stage(
            "category_amounts",
            lambda: periods.category_amounts(clean_periods(transactions, fill_values)),
        )
        return cls(fill_values, amounts_df)

    @classmethod
    def load(cls, workspace: Workspace) -> PeriodState:
        return cls(
            workspace.load("transaction_fills"), workspace.read("category_amounts")
        )

    def save(self, workspace: Workspace) -> None:
        workspace.save("transaction_fills", self.fills)
        workspace.write("category_amounts", self.category_amounts.hint("rebalance"))

    @cached_property
    def statistics(self) -> Mapping[str, DataFrame]:
        return periods.compute_category_statistics(self.category_amounts)

    def features(
        self, transactions: Mapping[str, DataFrame], as_of: dt.date
    ) -> DataFrame:
        """Compute the 80 features per period and card from raw transactions."""
        return self.roll_up(clean_periods(transactions, self.fills), as_of)

    def roll_up(self, cleaned_df: DataFrame, as_of: dt.date) -> DataFrame:
        """Aggregate cleaned transactions into period features. ``price`` is cheaper to recompute than to shuffle."""
        return periods.period_features(cleaned_df.drop("price"), self.statistics, as_of)


@dataclass(frozen=True)
class FeatureState:
    """Fitted state for the 221 features. Given this state, a card's features depend only on its own data."""

    as_of: dt.date
    cards: CardEncoder
    periods: PeriodState
    fills: FillValues

    @classmethod
    def load(cls, workspace: Workspace) -> FeatureState:
        """Read the ``state`` folder written by ``build_model_features``."""
        as_of = dt.date.fromisoformat(workspace.load("as_of"))
        components = run_concurrently(
            workspace.spark,
            lambda: CardEncoder.load(workspace),
            lambda: PeriodState.load(workspace),
        )
        return cls(as_of, *components, workspace.load(FEATURE_FILLS))

    def save(self, workspace: Workspace) -> None:
        """Write a copy of the state, for example to a model's folder."""
        workspace.save("as_of", self.as_of)
        workspace.save(FEATURE_FILLS, self.fills)
        run_concurrently(
            workspace.spark,
            lambda: self.cards.save(workspace),
            lambda: self.periods.save(workspace),
        )

    def features(self, cards_df: DataFrame, period_features: DataFrame) -> DataFrame:
        """Compute imputed feature rows for the given raw cards."""
        card_features = self.cards.features(cards_df, self.as_of)
        return fill_nulls(
            combine_features(card_features, period_features, self.as_of), self.fills
        )


def combine_features(
    card_features: DataFrame, period_features: DataFrame, as_of: dt.date
) -> DataFrame:
    """Join card and period features and add the derived ones, giving 221 unimputed doubles in a fixed order."""
    card_columns = [
        name
        for name in card_features.columns
        if name not in (*CARD_KEY, *LABEL_COLUMNS, FIRST_ACTIVE_MONTH_COLUMN)
    ]
    period_columns = [
        derived.period_column_name(period, name)
        for feature_group in (
            periods.DATE_FEATURES,
            periods.CONTEXT_FEATURES,
            periods.SPEND_FEATURES,
        )
        for period in PERIODS
        for name in feature_group
    ]
    derived_exprs = (
        derived.build_lifecycle_features(as_of)
        | derived.build_period_comparison_features()
        | derived.build_customer_value_features()
    )
    date_columns = [
        derived.period_column_name(period, name)
        for period in PERIODS
        for name in periods.DATE_VALUED_FEATURES
    ]
    joined_df = derived.join_period_features(
        card_features, periods.split_by_period(period_features)
    ).withColumns(
        derived_exprs | {name: epoch_seconds(col(name)) for name in date_columns}
    )
    return select_finite_doubles(
        joined_df,
        [*CARD_KEY, *LABEL_COLUMNS],
        [*card_columns, *period_columns, *derived_exprs],
    )


def _impute_features(
    table: FeatureTable, state_workspace: Workspace, features: Sequence[str]
) -> FeatureTable:
    """Impute nulls with each feature's training-set mode, and report the features that have no mode."""
    fill_values = state_workspace.remember(
        FEATURE_FILLS, lambda: compute_wide_modes(table.train, features, FILL_DECIMALS)
    )
    features_without_mode = [name for name in features if fill_values[name] is None]
    table.work.report(
        lambda: {
            "features": len(table.features),
            "features_with_nulls": features_without_mode,
        }
    )
    return FeatureTable(fill_nulls(table.rows, fill_values), table.work)


def _read_inputs(tables: Tables, card_sets: Sequence[str]) -> dict[str, DataFrame]:
    return tables.read_all(
        [
            *(f"{name}_cards" for name in card_sets),
            *(f"{name}_transactions" for name in PERIODS),
        ]
    )


def build_model_features(
    tables: Tables,
    workspace: Workspace,
    as_of: dt.date,
    card_sets: Sequence[str] = (TRAIN, SCORING),
    store_cleaned: bool = False,
) -> FeatureTable:
    """Build the 221 model features, staged under ``features`` in the workspace.

    Cleaning is a cheap projection, so cleaned transactions are written only if ``store_cleaned`` is set. Fill values and
    category statistics are fitted on all transactions, but without the scoring set only the requested cards are aggregated.
    """
    workspace = workspace.section(
        "features", tables.signature(*_read_inputs(tables, card_sets)), as_of
    )
    state_workspace = workspace.section(STATE)
    state_workspace.save("as_of", as_of)

    def build_card_block() -> DataFrame:
        encoder = CardEncoder.learn(tables.read("train_cards"), state_workspace)
        return encoder.features(tables.cards(card_sets), as_of)

    def build_period_block() -> DataFrame:
        period_state = PeriodState.learn(tables.periods(), state_workspace)
        cleaned_df = clean_periods(tables.periods(), period_state.fills)
        source_df = (
            workspace.stage("cleaned_transactions", lambda: cleaned_df, ["period"])
            if store_cleaned
            else cleaned_df
        )
        if SCORING not in card_sets:
            source_df = prefilter_by_key_bitmap(
                source_df, tables.cards(card_sets).select("card_id")
            )
        return workspace.stage(
            "period_features",
            lambda: period_state.roll_up(source_df, as_of),
            ["period"],
        )

    blocks = run_concurrently(
        workspace.spark,
        lambda: workspace.stage("card_features", build_card_block),
        build_period_block,
    )
    unfilled_table = FeatureTable(
        workspace.stage(
            UNFILLED, lambda: combine_features(*blocks, as_of), ["card_set"]
        ),
        workspace,
    )
    return _impute_features(unfilled_table, state_workspace, unfilled_table.features)


def build_merchant_blocks(tables: Tables, workspace: Workspace) -> list[DataFrame]:
    """Build the 28 measures and 115 indicators per card from imputed merchant attributes."""
    input_signature = tables.signature(
        "merchants", *(f"{period}_transactions" for period in PERIODS)
    )
    workspace = workspace.section("merchant_features", input_signature)
    merchants_df = tables.read("merchants")
    visits_df = workspace.stage(
        "visits",
        lambda: merchants.count_visits(drop_outlier_amount(tables.transactions())),
    )
    attributes = (*merchants.MEASURES, *merchants.CODED_ATTRIBUTES)
    fill_values = workspace.remember(
        "merchant_fills",
        lambda: merchants.learn_pair_fills(visits_df, merchants_df, attributes),
    )
    return _stage_merchant_blocks(visits_df, merchants_df, fill_values, workspace)


def add_merchant_features(
    table: FeatureTable, blocks: Sequence[DataFrame], tables: Tables
) -> FeatureTable:
    """Append the merchant features to the table and impute their nulls with the training-set mode."""
    workspace = table.work.section("with_merchants", tables.signature("merchants"))
    joined_df = left_join_blocks(table.rows, ["card_id"], *blocks)
    merchant_columns = [
        name for block in blocks for name in block.columns if name != "card_id"
    ]
    unfilled_table = FeatureTable(
        select_finite_doubles(joined_df, table.rows.columns, merchant_columns),
        workspace,
    )
    return _impute_features(unfilled_table, workspace.section(STATE), merchant_columns)


def _stage_merchant_blocks(
    visits_df: DataFrame,
    merchants_df: DataFrame,
    fill_values: FillValues,
    workspace: Workspace,
) -> list[DataFrame]:
    return run_concurrently(
        workspace.spark,
        lambda: workspace.stage(
            "merchant_measures",
            lambda: merchants.merchant_measures(visits_df, merchants_df, fill_values),
        ),
        lambda: workspace.stage(
            "merchant_indicators",
            lambda: merchants.merchant_indicators(visits_df, merchants_df, fill_values),
        ),
    )


def build_pooled_features(
    tables: Tables,
    workspace: Workspace,
    as_of: dt.date,
    card_sets: Sequence[str] = (TRAIN, SCORING),
) -> FeatureTable:
    """Build the 254 first-generation features: one-hot card attributes and unimputed aggregates over both periods combined."""
    workspace = workspace.section(
        "pooled_features",
        tables.signature("merchants", *_read_inputs(tables, card_sets)),
        as_of,
    )
    transactions_df = workspace.stage(
        "pooled_transactions", lambda: drop_outlier_amount(tables.transactions())
    )

    def build_pooled_merchant_blocks() -> list[DataFrame]:
        visits_df = workspace.stage(
            "visits", lambda: merchants.count_visits(transactions_df)
        )
        return _stage_merchant_blocks(
            visits_df, tables.read("merchants"), {}, workspace
        )

    transaction_mix_df, calendar_mix_df, merchant_blocks = run_concurrently(
        workspace.spark,
        lambda: workspace.stage(
            "transaction_mix", lambda: pooled.transaction_mix(transactions_df)
        ),
        lambda: workspace.stage(
            "calendar_mix", lambda: pooled.calendar_mix(transactions_df, as_of)
        ),
        build_pooled_merchant_blocks,
    )
    joined_df = left_join_blocks(
        one_hot_encode_cards(tables.cards(card_sets), as_of),
        ["card_id"],
        transaction_mix_df,
        calendar_mix_df,
        *merchant_blocks,
    )
    return FeatureTable(
        select_finite_doubles(
            joined_df,
            [*CARD_KEY, "target"],
            FeatureTable(joined_df, workspace).features,
        ),
        workspace,
    )
