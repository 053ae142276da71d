"""A table of fixed size with a bit for each of any number of hashes.

Every task can hold it, however many hashes there are. It never misses a hash that was put in. It
may claim a few others, so whoever asks it must be able to live with those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
PART = 32768  # bits in a row of Spark's bitmap aggregates


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The table of all values in a column of well-spread 64-bit hashes. Spark sets the bits; the
    driver gathers at most 8 MB."""
    place = F.col(column).bitwiseAND(BITS - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((BITS // PART, PART // 8), np.uint8)
    for row in parts.collect():
        table[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    place = hashes & np.uint64(BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
