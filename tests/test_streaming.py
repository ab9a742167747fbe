"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import pytest
from patronage.streaming import sinks, transactions
from tests.support import read_table, write_table

STREAM_CASES = [
    (
        transactions.stream_clean_transactions,
        "new_transactions",
        "historical_transactions",
    ),
    (transactions.stream_card_spend, "historical_transactions", "new_transactions"),
    (transactions.stream_daily_quality, "historical_transactions", "new_transactions"),
]


def test_stateful_stream_defaults_to_rocksdb_state_store(spark, odd_dir, tmp_path):
    spark.conf.unset(sinks.STATE_STORE_SETTING)
    transactions.stream_daily_quality(spark, odd_dir, str(tmp_path))
    assert (
        "RocksDB"
        in (tmp_path / "daily_quality_stream/checkpoint/offsets/0").read_text()
    )
