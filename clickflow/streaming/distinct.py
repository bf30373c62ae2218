"""Each record of a stream once, with one bit of state per offset.

Records are known by their topic, partition and offset. Offsets are cut into ranges, and the state of a
range is a bitmap of the offsets seen in it: 4 KB for 32,768 records, where keys of their own would take
a hundred times as much. It has no time limit, as any limit would count a later redelivery again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampType

from ..sources.topics import RECORD_KEY

# Offsets of a range, as a power of two.
RANGE_BITS = 15


def _first_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the rows of one range whose offset was not seen before."""
    size = 1 << RANGE_BITS
    seen = (np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool) if state.exists
            else np.zeros(size, bool))
    for rows in frames:
        place = rows["offset"].to_numpy() & (size - 1)
        new = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
        seen[place] = True
        yield rows[new].drop(columns="_range")
    state.update((np.packbits(seen).tobytes(),))


def distinct_stream(rows: DataFrame) -> DataFrame:
    """Drop the rows of records that were seen before, however late and in whatever order copies arrive.

    Filter and project first: copies are alike, so they pass together, and only what is left
    moves and leaves state. Whole-number columns must not hold nulls.
    """
    times = [f.name for f in rows.schema if isinstance(f.dataType, TimestampType)]
    plain = rows.withColumns({c: F.unix_micros(c) for c in times})  # free of time zones on the way
    ranged = plain.withColumn("_range", F.shiftright("offset", RANGE_BITS))
    found = ranged.groupBy(*RECORD_KEY[:2], "_range").applyInPandasWithState(
        _first_seen, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return found.withColumns({c: F.timestamp_micros(c) for c in times})
