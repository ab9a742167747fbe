"""Find keys that occur in multiple documents, along with each key's *owner*, the first document that contains it.

Each block of documents shuffles its distinct keys into buckets and receives the recurring ones back. A key present
in every text is emitted by every block, so its bucket would grow with the corpus. To limit this skew, blocks are
partitioned into *lanes* for two-stage aggregation. A lane pre-aggregates the keys of its blocks, emits them as if
it were a single block, and forwards the results to its blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from patronage.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    pack,
    find_run_offsets,
    sum_segments,
    stable_argsort,
    unpack,
)

KEY_OCCURRENCE_SCHEMA = (
    "bucket bigint, block bigint, keys binary, first_docs binary, shared binary"
)
_RECURRING_KEY_SCHEMA = "block bigint, bucket bigint, keys binary, owners binary"


class KeyOccurrences(NamedTuple):
    """Distinct keys, the first document containing each key, and whether another document also contains it."""

    keys: np.ndarray
    first_docs: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class RecurringKeyExchange:
    """Finds recurring keys across blocks partitioned into ``lanes`` lanes.

    A key stores its bucket id above its low 32 bits. Each lane sees only a fraction of the keys, so one lane-level
    bucket spans ``lanes`` global buckets. This also keeps many keys packed into each shuffled row.
    """

    lanes: int = 1

    def report(self, block: int, occurrences: KeyOccurrences) -> pa.Table:
        """Pack one block's keys into ``KEY_OCCURRENCE_SCHEMA`` rows, preserving key order within each bucket."""
        buckets, remainders = np.divmod(occurrences.keys, self._bucket_span)
        order = stable_argsort(buckets)
        offsets = find_run_offsets(buckets[order])
        return pa.table(
            {
                "bucket": buckets[order[offsets[:-1]]],
                "block": np.full(len(offsets) - 1, block),
                "keys": pack(remainders[order].astype(self._rest_type), offsets),
                "first_docs": pack(occurrences.first_docs[order], offsets),
                "shared": pack(occurrences.shared[order], offsets),
            }
        )

    def recurring(
        self, occurrences: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the recurring keys of each ``block`` and their owners, for use with :meth:`look_up`.

        With multiple lanes, ``occurrences`` is read twice, so it is first persisted with ``materialize``.
        """
        if self.lanes == 1:
            return occurrences.groupBy("bucket").applyInArrow(
                lambda rows: self._confirm(rows), _RECURRING_KEY_SCHEMA
            )
        by_lane = (
            materialize(occurrences)
            .withColumn("lane", col("block") % self.lanes)
            .groupBy("lane", "bucket")
        )
        lane_results = RecurringKeyExchange().recurring(
            by_lane.applyInArrow(
                lambda rows: self._sum_up(rows), KEY_OCCURRENCE_SCHEMA
            ),
            materialize,
        )
        lane_results = lane_results.withColumn(
            "lane_bucket", expr(f"bucket div {self.lanes}")
        ).groupBy("block", "lane_bucket")
        return by_lane.cogroup(lane_results).applyInArrow(
            lambda rows, results: self._pass_on(rows, results), _RECURRING_KEY_SCHEMA
        )

    def look_up(
        self, keys: np.ndarray, recurring_keys: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the ``keys`` that recur, and the owners of those keys."""
        indices = (
            pc.index_in(keys, pa.array(self._whole_keys(recurring_keys)))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            indices >= 0,
            unpack(recurring_keys["owners"], np.int64)[0][indices[indices >= 0]],
        )

    @property
    def _bucket_span(self) -> int:
        return self.lanes << 32

    @property
    def _rest_type(self) -> type:
        """The dtype of a key's remainder, the part not implied by its row's bucket."""
        return np.uint32 if self.lanes == 1 else np.int64

    def _whole_keys(self, rows: pa.Table) -> np.ndarray:
        remainders, offsets = unpack(rows["keys"], self._rest_type)
        return (
            np.repeat(
                column_to_numpy(rows, "bucket") * self._bucket_span, np.diff(offsets)
            )
            + remainders
        )

    def _merge(self, occurrences: pa.Table) -> tuple[KeyOccurrences, np.ndarray]:
        """Merge one bucket's occurrences by key. Also return the index of each input key in the merged result."""
        remainders = unpack(occurrences["keys"], self._rest_type)[0].astype(np.int64)
        order = stable_argsort(remainders)
        run_offsets = find_run_offsets(remainders[order])
        run_lengths = np.diff(run_offsets)
        first_indices = order[run_offsets[:-1]]
        inverse = np.empty(len(remainders), np.int32)
        inverse[order] = np.repeat(
            np.arange(len(run_lengths), dtype=np.int32), run_lengths
        )
        merged = KeyOccurrences(
            occurrences["bucket"][0].as_py() * self._bucket_span
            + remainders[first_indices],
            np.minimum.reduceat(
                unpack(occurrences["first_docs"], np.int64)[0][order], run_offsets[:-1]
            ),
            unpack(occurrences["shared"], bool)[0][first_indices] | (run_lengths > 1),
        )
        return merged, inverse

    def _answer(
        self, occurrences: pa.Table, is_recurring: np.ndarray, owners: np.ndarray
    ) -> pa.Table:
        remainders, offsets = unpack(occurrences["keys"], self._rest_type)
        offsets = lengths_to_offsets(sum_segments(is_recurring, offsets, np.int64))
        packed_columns = {
            "keys": pack(remainders[is_recurring], offsets),
            "owners": pack(owners, offsets),
        }
        result = pa.table(
            {
                "block": occurrences["block"],
                "bucket": occurrences["bucket"],
                **packed_columns,
            }
        )
        return result.filter(np.diff(offsets) > 0)

    def _confirm(self, occurrences: pa.Table) -> pa.Table:
        merged, inverse = self._merge(occurrences)
        is_recurring = merged.shared[inverse]
        return self._answer(
            occurrences, is_recurring, merged.first_docs[inverse[is_recurring]]
        )

    def _sum_up(self, occurrences: pa.Table) -> pa.Table:
        return RecurringKeyExchange().report(
            occurrences["lane"][0].as_py(), self._merge(occurrences)[0]
        )

    def _pass_on(self, occurrences: pa.Table, recurring_keys: pa.Table) -> pa.Table:
        return self._answer(
            occurrences,
            *RecurringKeyExchange().look_up(
                self._whole_keys(occurrences), recurring_keys
            ),
        )
