"""Features derived from card attributes: the categorical columns and the activation month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, quarter, try_divide, year

from patronage.concurrency import map_concurrently_to_dict
from patronage.domain import (
    CARD_CATEGORICAL_COLUMNS,
    CARD_KEY,
    CARD_LEVELS,
    RARE_TARGET_THRESHOLD,
)
from patronage.functions import dates
from patronage.functions.coding import one_hot_encode
from patronage.functions.numeric import row_statistics
from patronage.operators.columns import alias_expressions
from patronage.operators.encoding import fit_target_encoding, target_encode
from patronage.operators.impute import FillValues, fill_nulls, compute_modes
from patronage.operators.joins import materialize
from patronage.sources.workspace import Workspace

FIRST_ACTIVE_MONTH_COLUMN = "first_active_month"
TENURE_COLUMN = "first_active_month_diff_from_today"


def is_rare() -> Column:
    """Return whether the target is below the rare-card threshold, or null if the target is null."""
    return col("target") < RARE_TARGET_THRESHOLD


def with_rare_flag(cards: DataFrame) -> DataFrame:
    """Add ``rare_datapoints``: 1 for rare cards, 0 for other cards, and null if the target is missing."""
    if "target" not in cards.columns:
        cards = cards.withColumn("target", lit(None).cast("double"))
    return cards.withColumn("rare_datapoints", is_rare().cast("int"))


def _with_parsed_month(cards: DataFrame) -> DataFrame:
    return cards.withColumn(
        FIRST_ACTIVE_MONTH_COLUMN, dates.month_start(col(FIRST_ACTIVE_MONTH_COLUMN))
    )


def fit_card_fill_values(
    train_df: DataFrame,
    columns: Sequence[str] = (FIRST_ACTIVE_MONTH_COLUMN, *CARD_CATEGORICAL_COLUMNS),
) -> FillValues:
    """Compute the mode of each column over the training cards, ignoring invalid activation months."""
    return compute_modes(_with_parsed_month(train_df), columns)


def impute_cards(cards: DataFrame, fill_values: FillValues) -> DataFrame:
    """Parse the activation month to its start date, then impute null categoricals and null or invalid months."""
    return fill_nulls(_with_parsed_month(cards), fill_values)


@dataclass(frozen=True)
class CardEncoder:
    """Fill values and target encodings (the rare-card rate per category level) fitted on the training cards."""

    fills: FillValues
    encodings: Mapping[str, DataFrame]

    @classmethod
    def learn(cls, train_df: DataFrame, workspace: Workspace) -> CardEncoder:
        """Fit the encoder on the training cards and save it to ``workspace``."""
        fill_values = workspace.remember(
            "card_fills", lambda: fit_card_fill_values(train_df)
        )
        imputed_df = with_rare_flag(impute_cards(train_df, fill_values))

        def fit_encoding(column: str) -> DataFrame:
            return materialize(
                workspace.stage(
                    f"{column}_encoding",
                    lambda: fit_target_encoding(imputed_df, column, "rare_datapoints"),
                )
            )

        return cls(
            fill_values,
            map_concurrently_to_dict(
                workspace.spark, fit_encoding, CARD_CATEGORICAL_COLUMNS
            ),
        )

    @classmethod
    def load(cls, workspace: Workspace) -> CardEncoder:
        return cls(
            workspace.load("card_fills"),
            {
                column: materialize(workspace.read(f"{column}_encoding"))
                for column in CARD_CATEGORICAL_COLUMNS
            },
        )

    def save(self, workspace: Workspace) -> None:
        workspace.save("card_fills", self.fills)
        for column, encoding in self.encodings.items():
            workspace.write(f"{column}_encoding", encoding.hint("rebalance"))

    def features(self, cards: DataFrame, as_of: dt.date) -> DataFrame:
        """Return the key, labels and 22 card features, followed by the imputed ``first_active_month`` as a date."""
        encoded_df = with_rare_flag(impute_cards(cards, self.fills))
        for column, encoding in self.encodings.items():
            encoded_df = target_encode(encoded_df, column, encoding)

        tenure = dates.days_until(col(FIRST_ACTIVE_MONTH_COLUMN), as_of)
        rare_rates = dict(enumerate(map(col, CARD_CATEGORICAL_COLUMNS), start=1))
        products = {index: tenure * rate for index, rate in rare_rates.items()}
        ratios = {index: try_divide(rate, tenure) for index, rate in rare_rates.items()}
        features = {
            "quarter_first_active_month": quarter(FIRST_ACTIVE_MONTH_COLUMN),
            TENURE_COLUMN: tenure,
            **{f"cat_time_feature{index}": expr for index, expr in products.items()},
            **{f"cat_time_ratio{index}": expr for index, expr in ratios.items()},
            **{
                f"feature_{name}": expr
                for name, expr in row_statistics(list(rare_rates.values())).items()
            },
        }
        # The interaction features are also output under a second set of names; correlation pruning drops these duplicates.
        for index in rare_rates:
            features[f"days_feature_{index}"] = products[index]
            features[f"days_feature_{index}_ratio"] = ratios[index]
        return encoded_df.select(
            *CARD_KEY,
            "target",
            "rare_datapoints",
            *CARD_CATEGORICAL_COLUMNS,
            *alias_expressions(features),
            FIRST_ACTIVE_MONTH_COLUMN,
        )


def one_hot_encode_cards(
    cards: DataFrame, as_of: dt.date, vocabulary: Mapping[str, Sequence] = CARD_LEVELS
) -> DataFrame:
    """One-hot encode the categoricals, and replace the activation month with tenure in months and activation year."""
    return (
        _with_parsed_month(cards)
        .withColumns(
            {
                **one_hot_encode(vocabulary),
                TENURE_COLUMN: dates.months_until(
                    col(FIRST_ACTIVE_MONTH_COLUMN), as_of
                ),
                "year_of_joining": year(FIRST_ACTIVE_MONTH_COLUMN),
            }
        )
        .drop(FIRST_ACTIVE_MONTH_COLUMN, *vocabulary)
    )
