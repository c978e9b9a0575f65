"""A size-bounded blocked Bloom filter that drops most non-matching join keys before the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

# 32 MB. Exceeding this capacity only raises the false positive rate.
MAX_CELLS = 2**22

# The four lowest 6-bit groups of a hash each select a bit within a cell. The higher bits select the cell.
_CELL_SHIFT = 24
_BIT_SHIFTS = range(0, _CELL_SHIFT, 6)


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter for 64-bit hashes, with no false negatives and few false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_count: int) -> BloomFilter:
        """Build a filter from a column of about ``expected_count`` hashes, collecting only the cells to the driver."""
        cells = np.zeros(min(2 ** expected_count.bit_length(), MAX_CELLS), np.int64)
        cell_index = shiftright(column, _CELL_SHIFT).bitwiseAND(len(cells) - 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_masks = df.groupBy(cell_index).agg(expr(f"bit_or({mask_sql})")).toArrow()
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the hashes that may be in the filter."""
        positions = np.arange(len(hashes))
        cells = self.cells[hashes >> _CELL_SHIFT & len(self.cells) - 1]
        for shift in _BIT_SHIFTS:
            matches = np.flatnonzero(cells >> (hashes >> shift & 63) & 1 == 1)
            positions = positions[matches]
            hashes = hashes[matches]
            cells = cells[matches]
        return positions
