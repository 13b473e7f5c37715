"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy, to prune unmatched keys before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

_KEYS_PER_CELL = 6
_MAX_CELLS = 1 << 22
# Three 6-bit fields of a key each select one bit in its cell. The remaining bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with no false negatives. Its size is capped, so the false positive rate grows with more keys."""

    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, count: int) -> KeyFilter:
        """Build a filter from the ``key`` column, sized for ``count`` rows."""
        cells = np.zeros(min(count // _KEYS_PER_CELL + 1, _MAX_CELLS), np.int64)
        bit_masks = [
            expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
            for shift in _BIT_SHIFTS
        ]
        cell_index = (
            pmod(shiftright("key", _CELL_SHIFT), lit(len(cells)))
            .cast("int")
            .alias("cell")
        )
        cell_bits = (
            rows.groupBy(cell_index)
            .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
            .toArrow()
        )
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return self.cells[(keys >> _CELL_SHIFT) % len(self.cells)] & masks == masks
