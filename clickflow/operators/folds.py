"""User-defined ordered folds per key, split so that a hot key is never
folded in one task.

A fold is given as three callbacks over a state (a dict of the state
columns):

- ``initial()``: the empty state;
- ``aggregate(state, rows)``: the state after the rows of one slice, given
  as a pandas DataFrame already sorted in record order;
- ``merge(earlier, later)``: the state of two consecutive stretches of
  records, which must be associative.

Rows of each key are cut into event-time slices. Each (key, slice) is folded
on its own with ``applyInPandas``, and the per-slice states are merged in
slice order per key. A group holds at most one slice of one key, or the
slice states of one key.

A fold without an associative merge can't be split. ``fold_in_order`` takes
any step function and passes each key's sorted rows through it one by one.
The rows stream from Spark's sort, which can spill, so a hot key takes time
but no more memory than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .running import DEFAULT_SLICE_SECONDS, time_slice


@dataclass(frozen=True)
class Fold:
    """An ordered fold: ``state_schema`` is a DDL list of the state columns."""

    state_schema: str
    initial: Callable[[], dict]
    aggregate: Callable[[dict, pd.DataFrame], dict]
    merge: Callable[[dict, dict], dict]


def _schema_fields(schema: str) -> list[str]:
    return [part.strip().split()[0].strip("`") for part in schema.split(",")]


def fold_per_key(df: DataFrame, keys: list[str], order: list[str], fold: Fold,
                 ts: str = "ts", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per key: the key columns and the folded state columns."""
    state_fields = _schema_fields(fold.state_schema)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in df.schema.fields if f.name in keys)
    sliced = df.withColumn("_slice", time_slice(F.col(ts), slice_seconds))

    def fold_slice(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, kind="stable")
        state = fold.aggregate(fold.initial(), rows.drop(columns=["_slice"]))
        out = {k: [rows[k].iloc[0]] for k in keys}
        out["_slice"] = [int(rows["_slice"].iloc[0])]
        out.update({f: [state[f]] for f in state_fields})
        return pd.DataFrame(out)

    partial = sliced.groupBy(*keys, "_slice").applyInPandas(
        fold_slice, f"{key_schema}, _slice bigint, {fold.state_schema}")

    def merge_slices(states: pd.DataFrame) -> pd.DataFrame:
        states = states.sort_values("_slice", kind="stable")
        state = fold.initial()
        for row in states[state_fields].to_dict("records"):  # keeps large integers whole
            state = fold.merge(state, row)
        out = {k: [states[k].iloc[0]] for k in keys}
        out.update({f: [state[f]] for f in state_fields})
        return pd.DataFrame(out)

    return partial.groupBy(*keys).applyInPandas(merge_slices, f"{key_schema}, {fold.state_schema}")


#: Keys whose results are passed on together.
KEYS_AT_ONCE = 1000


def fold_in_order(df: DataFrame, keys: list[str], order: list[str], initial: Callable[[tuple], tuple],
                  step: Callable[[tuple, dict, tuple], tuple], value_schema: str) -> DataFrame:
    """One row per key: the key columns and the value after the key's last row.

    ``initial(key)`` gives a key's first value and ``step(key, row, value)`` the
    next one, with the row as a dict. A value is a tuple with the columns of
    ``value_schema``, a DDL list.
    """
    schema = StructType([df.schema[k] for k in keys] + StructType.fromDDL(value_schema).fields)
    arrow_schema = to_arrow_schema(schema)

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, row)) for row in done],
                                          arrow_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for key, same in groupby(rows, lambda row: tuple(row[k] for k in keys)):
            value = initial(key)
            for row in same:
                value = step(key, row, value)
            done.append(key + value)
            if len(done) == KEYS_AT_ONCE:
                yield table(done)
                done = []
        yield table(done)

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInArrow(fold, schema))
