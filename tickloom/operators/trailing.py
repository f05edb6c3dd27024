"""Rolling window statistics that avoid processing a key's full history in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import exact


@dataclass(frozen=True)
class TrailingWindow:
    """Range frames over the bigint SQL expression ``position``, with maximum lookback ``reach``.

    Positions are partitioned into blocks of length ``block``. Rows near the end of a block are
    replicated to the next, so each block has its full lookback and can be computed independently.
    """

    keys: Sequence[str]
    position: str
    reach: int
    block: int

    def __post_init__(self) -> None:
        if not 0 < self.reach <= self.block:
            raise ValueError("the reach must be positive and no longer than a block")

    def frame(self, start: int, end: int = 0) -> WindowSpec:
        """Return the range frame from ``start`` to ``end`` inclusive, relative to the current row."""
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        return block_window.rangeBetween(start, end)

    def preceding_moments(self, value: str) -> Column:
        """Return ``exact.moments`` of ``value`` over the lookback, excluding the current position."""
        before_current = self.frame(Window.unboundedPreceding, -1)
        before_lookback = self.frame(Window.unboundedPreceding, -self.reach - 1)

        def subtract_prefix_sums(agg: Column) -> Column:
            return agg.over(before_current) - F.coalesce(
                agg.over(before_lookback), F.lit(0)
            )

        lookback_window = self.frame(-self.reach, -1)
        return exact.moments(
            value, lambda agg: agg.over(lookback_window), subtract_prefix_sums
        )

    def add(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns``, given as window expressions over this instance's frames."""
        offset = f"pmod(_position, {self.block})"
        block_start = f"_position - {offset}"
        target_blocks = (
            f"if({offset} < {self.block - self.reach},"
            f" array({block_start}), array({block_start}, {block_start} + {self.block}))"
        )
        return (
            df.selectExpr("*", f"{self.position} AS _position")
            .selectExpr("*", f"posexplode({target_blocks}) AS (_copy, _block)")
            .withColumns(dict(columns))
            .filter("_copy = 0")
            .drop("_position", "_copy", "_block")
        )
