"""Bitmaps of 64-bit hashes with a fixed size, to tell every task which hashes may matter.

A flag stands for all hashes with the same leading bits, so a task may let through more
than asked for, never less. The size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAG_BITS = 27  # 2**27 flags, 16 MB


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """Flag the leading bits of every hash in ``column``."""
    # At most one row per 64-bit word of the bitmap reaches the driver.
    rows = (
        hashes.select(F.shiftrightunsigned(column, 64 - FLAG_BITS).alias("x"))
        .groupBy(F.shiftright("x", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(x & 63 AS int)))").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (FLAG_BITS - 6), np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def flagged(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the (unsigned) hashes may be in the bitmap."""
    top = hashes >> np.uint64(64 - FLAG_BITS)
    return (bitmap[(top >> np.uint64(6)).astype(np.int64)] >> (top & np.uint64(63)) & np.uint64(1)).astype(bool)
