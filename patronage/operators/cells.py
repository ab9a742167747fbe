"""Value counts for many columns of mixed types in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from patronage.functions.numeric import round_float
from patronage.operators.columns import floating_columns, quoted, union_all


@dataclass(frozen=True)
class UnpivotedTable:
    """A long-format table with one row per cell of the source DataFrame.

    ``place`` is the index of the source column in ``names``. Values keep their data type: there is one
    value column (slot) per type, and ``slot_of`` maps each source column to its slot.
    """

    rows: DataFrame
    slot_of: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight: Column | int = 1
    ) -> UnpivotedTable:
        """Unpivot the columns. Each data type has its own scan, so a columnar file is still read only once."""
        dtypes = dict(df.dtypes)
        unpivoted_dfs, slot_of = [], {}
        for type_index, data_type in enumerate(
            dict.fromkeys(dtypes[name] for name in columns)
        ):
            slot = f"value_{type_index}"
            names = [name for name in columns if dtypes[name] == data_type]
            array_df = df.select(
                lit(weight).alias("weight"),
                expr(f"array({', '.join(map(quoted, names))}) AS row"),
            )
            exploded_df = array_df.selectExpr(
                "weight", f"posexplode_outer(row) AS (place, {slot})"
            )
            unpivoted_dfs.append(
                exploded_df.selectExpr(
                    "weight", f"place + {len(slot_of)} AS place", slot
                )
            )
            slot_of |= dict.fromkeys(names, slot)
        return cls(union_all(*unpivoted_dfs), slot_of)

    @property
    def names(self) -> list[str]:
        return list(self.slot_of)

    @property
    def slots(self) -> list[str]:
        return list(dict.fromkeys(self.slot_of.values()))

    def rounded(self, decimals: int) -> UnpivotedTable:
        """Return a copy with floating-point values rounded to ``decimals`` places."""
        float_slots = [
            slot for slot in floating_columns(self.rows) if slot in self.slots
        ]
        return replace(
            self,
            rows=self.rows.withColumns(
                {c: round_float(col(c), decimals) for c in float_slots}
            ),
        )

    def frequencies(self) -> DataFrame:
        """Return the total ``weight`` per source column and value, including null."""
        return self.rows.groupBy("place", *self.slots).agg(
            F.sum("weight").alias("weight")
        )
