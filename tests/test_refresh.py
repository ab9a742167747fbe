"""Tests that late-arriving files update features exactly once, however batched, without changing fitted state."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql.functions import array

from patronage.domain import CARD_KEY, DEFAULT_AS_OF
from patronage.features.tables import FeatureState
from patronage.operators.columns import create_local_df
from patronage.operators.encoding import one_hot_columns
from patronage.plans.common import get_model_features
from patronage.plans.refresh import RefreshedFeatures
from patronage.plans.transactions import encode_observed_levels
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from tests.support import assert_same_rows, to_pandas, make_purchase

OLD_PURCHASE = make_purchase(
    card_id="card_6", purchase_amount=0.25, category_3="unseen", month_lag=-2
)
NEW_PURCHASE = make_purchase(
    card_id="card_0",
    month_lag=1,
    purchase_date=dt.datetime(2018, 3, 3),
    installments=999,
)
PURCHASES_BY_FILE = {
    "first": [OLD_PURCHASE, OLD_PURCHASE, make_purchase(card_id="unlisted")],
    "second": [NEW_PURCHASE, OLD_PURCHASE],
}


def make_delivery_df(spark, *file_names):
    def build_csv(rows):
        lines = [
            TRANSACTIONS.names,
            *([str(row[name]) for name in TRANSACTIONS.names] for row in rows),
            ["junk"],
        ]
        return "\n".join(map(",".join, lines))

    return create_local_df(
        spark,
        [(name, build_csv(PURCHASES_BY_FILE[name])) for name in file_names],
        "file_name string, content string",
    )


def test_refresh_updates_only_affected_cards_and_recovers_after_restart(
    spark, odd_dir, output_for
):
    reader = Tables(spark, odd_dir)
    workspace = Workspace.open(spark, output_for(odd_dir))
    base_features = get_model_features(spark, odd_dir, workspace.root, DEFAULT_AS_OF)
    state_snapshot = {
        path: path.read_bytes()
        for path in Path(base_features.work.path("state")).rglob("*")
        if path.is_file()
    }

    interrupted = RefreshedFeatures(reader, workspace)
    interrupted.deliver(make_delivery_df(spark, "first"))
    interrupted.deliveries.load(make_delivery_df(spark, "second"))
    restarted = RefreshedFeatures(reader, workspace)
    assert restarted.table.applied_batches() == ["0", "1"]
    for _ in range(2):
        restarted.deliver(make_delivery_df(spark, "second", "first"))
    assert restarted.table.applied_batches() == ["0", "1", "2"]
    assert [line.reason for line in restarted.deliveries.rejected().collect()] == [
        "bad_shape"
    ] * 2
    assert all(path.read_bytes() == content for path, content in state_snapshot.items())

    def to_df(rows):
        return create_local_df(
            spark,
            [[row[name] for name in TRANSACTIONS.names] for row in rows],
            TRANSACTIONS,
        )

    state = FeatureState.load(base_features.work.section("state"))
    base_transactions = reader.periods()
    all_transactions = {
        "historical": base_transactions["historical"].union(to_df([OLD_PURCHASE] * 3)),
        "new": base_transactions["new"].union(to_df([NEW_PURCHASE])),
    }
    expected_df = state.features(
        reader.cards(), state.periods.features(all_transactions, DEFAULT_AS_OF)
    )
    result_df = restarted.table.read()
    assert_same_rows(result_df.drop("added_rows"), expected_df)
    updated_cards = to_pandas(result_df.where("added_rows > 0")).set_index(
        list(CARD_KEY)
    )
    assert updated_cards.added_rows.to_dict() == {
        ("train", "card_6"): 3,
        ("scoring", "card_6"): 3,
        ("train", "card_0"): 1,
    }
    assert (
        updated_cards.new_transactions_installments_sum["train", "card_0"]
        == state.periods.fills["new"]["installments"]
    )


def test_saved_vocabulary_encodes_new_data_consistently(spark, odd_dir, tmp_path):
    encode_observed_levels(
        spark, odd_dir, str(tmp_path), columns=["period", "category_3"]
    )
    vocabulary = json.loads((tmp_path / "observed_levels/vocabulary.json").read_text())[
        "value"
    ]
    indicators = one_hot_columns(vocabulary)
    stored_df = spark.read.parquet(str(tmp_path / "observed_levels/table"))
    assert stored_df.columns == [
        "period",
        "card_id",
        "purchase_date",
        "category_3",
        *indicators,
    ]
    assert (
        len({name.lower() for name in indicators})
        == sum(map(len, vocabulary.values()))
        > 6
    )

    new_df = create_local_df(
        spark,
        [("new", "A"), ("new", "never seen"), (None, None)],
        "period string, category_3 string",
    )
    encoded = [row for (row,) in new_df.select(array(*indicators.values())).collect()]
    assert [sum(row) for row in encoded] == [2, 1, 0] and encoded[0][
        2 + vocabulary["category_3"].index("A")
    ] == 1
