"""Jobs that relate a card's spending and merchants to its loyalty score, and the report that gathers them."""

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from patronage.concurrency import map_concurrently, run_concurrently
from patronage.domain import (
    DEFAULT_AS_OF,
    MERCHANT_ACTIVITY,
    MERCHANT_RANGE_COLUMNS,
    MERCHANT_TRENDS,
)
from patronage.features import activity, merchants
from patronage.features.activity import AMOUNT_DECIMALS
from patronage.features.cards import FIRST_ACTIVE_MONTH_COLUMN
from patronage.functions.dates import month_start, months_until
from patronage.operators.columns import (
    explode_records,
    create_local_df,
    alias_expressions,
    to_long,
    union_all,
)
from patronage.operators.distributions import joint_distribution
from patronage.operators.joins import left_join_blocks
from patronage.operators.ordering import with_row_number, paginate, top_rows
from patronage.operators.quantiles import box_statistics, quantile_bins
from patronage.plans import profiling
from patronage.sources.files import checkpoint
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace

GRID_BINS = 20


def card_category_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each training card's installment, amount and category totals beside its loyalty score."""
    tables = Tables(spark, data_dir)
    totals = _join_target(
        tables, activity.aggregate_category_totals(tables.transactions())
    )
    return Workspace.open(spark, output).write("card_category_totals", totals)


def card_merchant_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store how active and how highly graded each training card's merchants are, beside its score."""
    tables = Tables(spark, data_dir)
    return Workspace.open(spark, output).write(
        "card_merchant_activity",
        _merchant_activity_with_target(tables, _visit_counts(tables)),
    )


def card_merchant_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the mean sales and purchase trends of each training card's merchants, beside its score."""
    tables = Tables(spark, data_dir)
    return Workspace.open(spark, output).write(
        "card_merchant_averages",
        _merchant_trends_with_target(tables, _visit_counts(tables)),
    )


def card_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each training card's historical spending and place it in an exact spend decile.

    Deciles are closed on the right, so the smallest spend has none.
    """
    return quantile_bins(
        checkpoint(_training_spend(Tables(spark, data_dir))), "sum_hist_trans", "decile"
    )


def approx_spend_deciles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Place every card in a spend decile, with boundaries estimated to within ``rank_error`` of the cards."""
    spending = checkpoint(
        _historical_spend(Tables(spark, data_dir)).select("card_id", "spend")
    )
    return quantile_bins(
        spending, "spend", "decile", include_lowest=True, rank_error=rank_error
    )


def rank_cards_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by historical spending, ties to the smaller id."""
    spending = _historical_spend(Tables(spark, data_dir)).select(
        "card_id", "purchases", "spend"
    )
    return with_row_number(spending, _spend_sort_order())


def spend_ranking_page(
    spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 50
) -> DataFrame:
    """Return one page, counted from 1, of the ranking of cards by historical spending."""
    spending = _historical_spend(Tables(spark, data_dir)).select(
        "card_id", "purchases", "spend"
    )
    return paginate(spending, _spend_sort_order(), page_size, (page - 1) * page_size)


def top_spending_cards(
    spark: SparkSession, data_dir: str, cards: int = 25
) -> DataFrame:
    """List the cards with the highest historical spending and their amount statistics, without a full sort."""
    return top_rows(
        _historical_spend(Tables(spark, data_dir)), _spend_sort_order(), cards
    )


def target_box_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the loyalty score is spread across deciles of card spending and of merchant sales trend."""
    tables = Tables(spark, data_dir)
    return _decile_boxes(
        tables, _merchant_trends_with_target(tables, _visit_counts(tables))
    )


def target_box_by_merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the loyalty score is spread by the activity and grades of the merchants a card uses."""
    tables = Tables(spark, data_dir)
    return _activity_boxes(
        _merchant_activity_with_target(tables, _visit_counts(tables))
    )


def target_joint_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    bins: int = GRID_BINS,
) -> DataFrame:
    """Count training cards on a grid of loyalty score against tenure, installments and spending."""
    tables = Tables(spark, data_dir)
    cards = left_join_blocks(
        tables.read("train_cards"),
        ["card_id"],
        activity.aggregate_category_totals(tables.transactions()),
    )
    measures = {
        "tenure_months": months_until(
            month_start(col(FIRST_ACTIVE_MONTH_COLUMN)), as_of
        ),
        "installments": col("installments"),
        "purchase_amount": F.round("purchase_amount", AMOUNT_DECIMALS),
    }
    return _target_grid(cards, measures, bins)


def target_by_merchant_trend(
    spark: SparkSession, data_dir: str, bins: int = GRID_BINS
) -> DataFrame:
    """Count training cards on a grid of loyalty score against their merchants' six mean trends."""
    tables = Tables(spark, data_dir)
    return _trend_grid(
        _merchant_trends_with_target(tables, _visit_counts(tables)), bins
    )


class _Chart(NamedTuple):
    name: str
    kind: str
    build: Callable[[], DataFrame]


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Take the whole first look at the data, writing the table behind every chart to ``output/exploration``.

    Per-card roll-ups that several charts share are stored once, and a restart keeps the finished charts.
    Returns the report's index: each table's name, the kind of chart that suits it, its size and columns.
    """
    tables = Tables(spark, data_dir)
    work = Workspace.open(spark, output).section(
        "exploration", tables.signature(*tables.sources()), as_of
    )
    per_card = work.section("per_card")
    visits = per_card.stage(
        "visits", lambda: merchants.count_visits(tables.transactions())
    )
    trends, profile = run_concurrently(
        spark,
        lambda: per_card.stage(
            "merchant_averages", lambda: _merchant_trends_with_target(tables, visits)
        ),
        lambda: per_card.stage(
            "merchant_activity", lambda: _merchant_activity_with_target(tables, visits)
        ),
    )

    def from_job(job: Callable[..., DataFrame], kind: str, *options: object) -> _Chart:
        return _Chart(job.__name__, kind, partial(job, spark, data_dir, *options))

    charts = [
        _Chart("target_box_by_decile", "box", partial(_decile_boxes, tables, trends)),
        _Chart(
            "target_box_by_merchant_activity", "box", partial(_activity_boxes, profile)
        ),
        _Chart(
            "target_by_merchant_trend",
            "heat map",
            partial(_trend_grid, trends, GRID_BINS),
        ),
        from_job(target_joint_distribution, "heat map", as_of),
        from_job(profiling.amount_percentiles, "line"),
        from_job(profiling.kernel_density, "line"),
        from_job(profiling.value_histograms, "histogram"),
        from_job(profiling.value_counts, "bar"),
        from_job(profiling.rare_cohort_frequencies, "bar"),
        from_job(profiling.table_profile, "table"),
        from_job(profiling.missing_report, "table"),
        from_job(profiling.key_integrity_report, "table"),
        from_job(profiling.headline_shares, "table"),
    ]

    def store(chart: _Chart) -> tuple[str, str, int, str]:
        table = work.stage(chart.name, chart.build)
        return chart.name, chart.kind, table.count(), ", ".join(table.columns)

    index = map_concurrently(spark, store, charts)
    work.save("index", index)
    return create_local_df(
        spark,
        index,
        "table_name string, chart string, row_count bigint, columns string",
    )


def _join_target(tables: Tables, block: DataFrame) -> DataFrame:
    return left_join_blocks(
        tables.read("train_cards").select("card_id", "target"), ["card_id"], block
    )


def _visit_counts(tables: Tables) -> DataFrame:
    return checkpoint(merchants.count_visits(tables.transactions()))


def _merchant_activity_with_target(tables: Tables, visits: DataFrame) -> DataFrame:
    return _join_target(
        tables, merchants.merchant_activity(visits, tables.read("merchants"))
    )


def _merchant_trends_with_target(tables: Tables, visits: DataFrame) -> DataFrame:
    return _join_target(
        tables, merchants.merchant_trends(visits, tables.read("merchants"))
    )


def _historical_spend(tables: Tables) -> DataFrame:
    return activity.summarize_spend(tables.read("historical_transactions"))


def _training_spend(tables: Tables) -> DataFrame:
    summary = _historical_spend(tables).withColumnRenamed("spend", "sum")
    statistics = (
        col(name).alias(f"{name}_hist_trans")
        for name in ("sum", "mean", "std", "min", "max")
    )
    return _join_target(tables, summary.select("card_id", *statistics))


def _spend_sort_order() -> list[Column]:
    return [desc("spend"), asc("card_id")]


def _decile_boxes(tables: Tables, trends: DataFrame) -> DataFrame:
    measures = {"sum_hist_trans": _training_spend(tables), "avg_sales_lag12": trends}

    def with_deciles(name: str) -> DataFrame:
        values = checkpoint(
            measures[name].select(
                "target", F.round(name, AMOUNT_DECIMALS).alias("value")
            )
        )
        return quantile_bins(values, "value", "decile").withColumn("measure", lit(name))

    binned = union_all(*map_concurrently(tables.spark, with_deciles, measures))
    return box_statistics(
        binned.dropna(subset=["decile"]), "target", ["measure", "decile"], "cards"
    )


def _activity_boxes(profile: DataFrame) -> DataFrame:
    attributes = (*MERCHANT_ACTIVITY, *MERCHANT_RANGE_COLUMNS)
    levels = explode_records(
        {"attribute": name, "level": col(name).cast("string")} for name in attributes
    )
    rows = profile.select("target", levels).dropna(subset=["level"])
    return box_statistics(rows, "target", ["attribute", "level"], "cards")


def _target_grid(
    cards: DataFrame, measures: Mapping[str, Column], bins: int
) -> DataFrame:
    values = to_long(
        checkpoint(cards.select("target", *alias_expressions(measures))),
        ["target"],
        list(measures),
        "measure",
    )
    grid = joint_distribution(values, "measure", "value", "target", bins)
    return grid.withColumnsRenamed(
        {"y_bin": "target_bin", "rows": "cards", "y_mean": "target_mean"}
    )


def _trend_grid(trends: DataFrame, bins: int) -> DataFrame:
    return _target_grid(
        trends, {name: F.round(name, AMOUNT_DECIMALS) for name in MERCHANT_TRENDS}, bins
    )
