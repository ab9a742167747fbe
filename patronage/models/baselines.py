"""Group-mean baselines that a model must outperform to justify the cost of its features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from patronage.domain import CARD_CATEGORICAL_COLUMNS
from patronage.operators.columns import explode_records
from patronage.operators.joins import lookup_join, materialize

CARD_GROUPINGS = {
    "overall": (),
    "by_feature_1": ("feature_1",),
    "by_features": CARD_CATEGORICAL_COLUMNS,
    "by_month": ("first_active_month",),
}


def group_mean_predictions(
    df: DataFrame,
    label_col: str,
    groupings: Mapping[str, Sequence[str]] = CARD_GROUPINGS,
) -> DataFrame:
    """Return the label with in-sample and leave-one-out predictions for each input row and ``model``.

    ``in_sample`` is the mean label of the row's group, with null treated as a regular group key. ``left_out``
    is the leave-one-out mean; for a single-row group it falls back to the mean of all other rows, or 0 if
    there are none.
    """
    group_columns = list(
        dict.fromkeys(name for grouping in groupings.values() for name in grouping)
    )
    group_keys = explode_records(
        {
            "model": model,
            "group": struct(
                *(when(lit(c in grouping), col(c)).alias(c) for c in group_columns)
            ),
        }
        for model, grouping in groupings.items()
    )
    exploded_df = df.select(label_col, group_keys)
    group_stats = exploded_df.groupBy("model", "group").agg(
        F.sum(label_col).alias("labels"), count(label_col).alias("rows")
    )
    global_sum, global_count = df.agg(F.sum(label_col), count(label_col)).first()

    row_label = col(label_col)
    leave_one_out_mean = coalesce(
        try_divide(col("labels") - row_label, col("rows") - 1),
        try_divide(lit(global_sum) - row_label, lit(global_count - 1)),
        lit(0.0),
    )
    return lookup_join(
        exploded_df, materialize(group_stats), ["model", "group"], "inner"
    ).select(
        "model",
        label_col,
        (col("labels") / col("rows")).alias("in_sample"),
        leave_one_out_mean.alias("left_out"),
    )
