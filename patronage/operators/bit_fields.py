"""Carrying many small integers through a shuffle as one number.

A shuffled or sorted row takes eight bytes per column, even for a flag.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronage.operators.columns import quoted

_PACKED_COLUMN = "_bit_fields"
_MAX_PACKED_BITS = 63


@dataclass(frozen=True)
class BitFields:
    """By column, the SQL that moves its value to its bits of a bigint, and the SQL that reads it back."""

    writers: dict[str, str]
    readers: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, spans: Mapping[str, range]) -> BitFields:
        """A layout for the columns whose values lie in ``spans``, narrowest first. Those that do not fit stay apart."""
        sizes = {name: span.stop - span.start for name, span in spans.items()}
        writers, readers, used = {}, {}, 0
        for name in sorted(sizes, key=sizes.get):
            field = df.schema[name]
            low = spans[name].start
            size = sizes[name]
            # Values count from 0, and the number after the last stands for null.
            width = (size if field.nullable else size - 1).bit_length()
            if used + size.bit_length() > _MAX_PACKED_BITS:
                break
            writers[name] = (
                f"shiftleft(coalesce({quoted(name)} - ({low}L), {size}L), {used})"
            )
            code = f"shiftright({_PACKED_COLUMN}, {used}) & {2**width - 1}L"
            readers[name] = (
                f"cast(nullif({code}, {size}L) + ({low}L) AS {field.dataType.simpleString()})"
            )
            used += width
        return cls(writers, readers)

    def pack(self, df: DataFrame) -> DataFrame:
        """The rows with one column in place of those of the layout."""
        return df.withColumn(
            _PACKED_COLUMN, expr(" | ".join(["0L", *self.writers.values()]))
        ).drop(*self.writers)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Packed rows with their columns again, after all others."""
        return df.withColumns(
            {name: expr(reader) for name, reader in self.readers.items()}
        ).drop(_PACKED_COLUMN)
