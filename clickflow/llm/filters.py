"""Fixed-size hash filters: a set of any size as a bit map of bounded size, for use inside tasks.

A filter never misses a member; it may also admit some other values. It therefore only saves
work: an exact step always follows. The bit map has the same size whatever the input, so it can
be sent to every task.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, as a power of two: 4 MB.
FILTER_BITS = 25


def hash_filter(hashes: DataFrame, column: str = "hash", bits: int = FILTER_BITS) -> np.ndarray:
    """The bit map of a column of well-mixed 64-bit hashes."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = hashes.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def admits(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be a member."""
    slot = hashes & np.uint64(len(members) * 64 - 1)
    return (members[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def row_key(*columns: Column | str) -> Column:
    """A 64-bit key of a row's contents, equal for equal rows, also where columns are null."""
    return F.xxhash64(*columns)
