"""Test the recurring-key exchange against an in-memory dictionary of all key occurrences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from patronage.llm.corpus import prepare_session, stored
from patronage.llm.recurrence import RecurringKeyExchange, KeyOccurrences

BLOCKS, BUCKETS = 24, 11
KEY_IN_ALL_BLOCKS = (BUCKETS - 1) << 32 | 0xFFFFFFFF


def make_seen_for_block(block: int) -> KeyOccurrences:
    rng = np.random.default_rng(block)
    keys = np.unique(
        np.append(
            rng.integers(BUCKETS, size=60) << 32 | rng.integers(150, size=60),
            KEY_IN_ALL_BLOCKS,
        )
    )
    return KeyOccurrences(
        keys,
        BLOCKS * rng.integers(-50, 50, len(keys)) + block,
        rng.random(len(keys)) < 0.1,
    )


@pytest.mark.parametrize("lanes", [1, 4, BLOCKS])
def test_every_block_receives_owners_of_its_recurring_keys(spark, lanes):
    prepare_session(spark)
    exchange = RecurringKeyExchange(lanes)
    occurrences = defaultdict(list)
    for block in range(BLOCKS):
        for key, first_doc, is_shared in zip(*make_seen_for_block(block)):
            occurrences[key] += [first_doc] * (1 + is_shared)
    reports = pa.concat_tables(
        exchange.report(block, make_seen_for_block(block)) for block in range(BLOCKS)
    )
    assert len(reports) <= BLOCKS * -(-BUCKETS // lanes)
    responses = exchange.recurring(
        spark.createDataFrame(reports.combine_chunks()), stored
    ).toArrow()
    for block in range(BLOCKS):
        keys = make_seen_for_block(block).keys
        is_recurring, owners = exchange.look_up(
            keys, responses.filter(pc.equal(responses["block"], block))
        )
        assert dict(zip(keys[is_recurring], owners)) == {
            key: min(occurrences[key]) for key in keys if len(occurrences[key]) > 1
        }
        assert is_recurring[-1] and not is_recurring.all()
