"""A fixed-size Bloom filter for pruning non-matching rows before a shuffle.

The filter has no false negatives. Adding too many hashes raises the false positive rate, which
slows the subsequent exact join but does not change its result.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

from starwright.storage.scratch import checkpoint

# A hash's low bits select a 64-bit cell; the six-bit fields at these offsets select three bits in it.
_HASH_BIT_OFFSETS = (40, 46, 52)


class HashFilter:
    """Bloom filter over one column of uniform 64-bit hashes, in at most `2 ** cell_bits` cells."""

    def __init__(self, hashes: DataFrame, cell_bits: int = 20) -> None:
        self._size = 1 << cell_bits
        hash_col = col(hashes.columns[0])
        cells = hashes.groupBy(hash_col.bitwiseAND(self._size - 1).alias("_cell"))
        self._cells = checkpoint(cells.agg(bit_or(_mask(hash_col)).alias("_bits")))

    def screen(self, df: DataFrame, hash_col: Column, how: str = "semi") -> DataFrame:
        """Return rows whose `hash_col` may be in the filter, or all other rows if `how='anti'`."""
        same_cell = col("_cell") == hash_col.bitwiseAND(self._size - 1)
        all_bits_set = col("_bits").bitwiseAND(_mask(hash_col)) == _mask(hash_col)
        return df.join(broadcast(self._cells), same_cell & all_bits_set, how)

    def to_numpy(self) -> np.ndarray:
        """Collect the cells into a dense array for `might_contain`."""
        nonzero_cells = self._cells.toArrow()
        cells = np.zeros(self._size, np.uint64)
        cells[nonzero_cells["_cell"].to_numpy()] = (
            nonzero_cells["_bits"].to_numpy().view(np.uint64)
        )
        return cells


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned hashes that may be in the filter stored in `cells`."""
    bits = cells[hashes.view(np.int64) & (len(cells) - 1)]
    all_bits_set = np.ones(len(hashes), np.uint64)
    for offset in _HASH_BIT_OFFSETS:
        all_bits_set &= bits >> ((hashes >> np.uint64(offset)) & np.uint64(63))
    return all_bits_set.astype(bool)


def _mask(hash_col: Column) -> Column:
    mask = lit(0).cast("long")
    for offset in _HASH_BIT_OFFSETS:
        bit_index = shiftrightunsigned(hash_col, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return mask
