"""Running aggregates per key in record order, safe for very hot keys.

A changelog ("the value of the key after each record") is a running
aggregate over a window partitioned by the key. Written directly, one task
would sort every row of the hottest key. Here the rows are first sorted into
ranges of about equal size, by key and record order, whatever the keys:

1. within each (range, key), a running aggregate in record order;
2. for keys that reach over several ranges, the totals of their earlier ranges.
   Only one key can cross from a range into the next, so these are fewer rows
   than there are ranges;
3. these totals, sent to all tasks, are combined with the running values.

So no task holds more of a key than a range, even if all of its rows fall into
one second. The ranges are checkpointed once into the session's checkpoint
folder, so the input (often a parsed and de-duplicated log) is computed a single time.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_SLICE_SECONDS = 3600


@dataclass(frozen=True)
class Measure:
    """A running measure: ``kind`` is ``"sum"``, ``"max"`` or ``"min"`` of ``expr``."""

    name: str
    kind: str
    expr: Column


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unsupported running measure {kind!r}")


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull(), within).otherwise(before + F.coalesce(within, F.lit(0)))
    # Both skip nulls, so a key's first range keeps its own values.
    return F.least(before, within) if kind == "min" else F.greatest(before, within)


def time_slice(ts: Column, slice_seconds: int) -> Column:
    """Index of the fixed-width event-time slice that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(slice_seconds * 1_000_000))


def running_aggregates(df: DataFrame, keys: list[str], order: list[str | Column],
                       measures: list[Measure], include_current: bool = True) -> DataFrame:
    """Add one column per measure: its running value per key, in ``order``, up to
    and including the row (or only over earlier rows, when ``include_current``
    is false). Key columns must be non-null. Descending columns in ``order`` make
    it run from a key's last row to its first.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*keys, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    last_row = Window.currentRow if include_current else -1
    in_range = (Window.partitionBy("_range", *keys).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, last_row))
    of_key = Window.partitionBy(*keys).orderBy("_range")
    earlier = of_key.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "_range").agg(
        *[_agg(m.kind, m.expr).alias(f"_tot_{m.name}") for m in measures])
    carried = totals.select(
        *keys, "_range", F.row_number().over(of_key).alias("_nth"),
        *[_agg(m.kind, F.col(f"_tot_{m.name}")).over(earlier).alias(f"_before_{m.name}")
          for m in measures]).where(F.col("_nth") > 1).drop("_nth")
    running = ranged.select(
        "*", *[_agg(m.kind, m.expr).over(in_range).alias(f"_in_{m.name}") for m in measures])
    # Fewer rows than ranges, as only one key crosses from each range into the next.
    return running.join(F.broadcast(carried), [*keys, "_range"], "left").select(
        *df.columns,
        *[_combine(m.kind, F.col(f"_before_{m.name}"), F.col(f"_in_{m.name}")).alias(m.name)
          for m in measures],
    )
