"""Streaming jobs that run a caller's own logic: stateful processors with timers, and folds.

``run_processor`` takes any ``StatefulProcessor``: what to do at the start, for new rows of a key and when a
timer is due. ``ActiveBrowsers`` is one, which keeps the browsers on the site. ``fold_stream`` takes an
initial value and a step per row, like ``operators.folds.fold_in_order``.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import decode
from ..sources.topics import RECORD_KEY
from .tables import DELETED_COLUMN, run_stream, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ACTIVE_SCHEMA = ("browser_hash string, recent_views bigint, last_view_ts timestamp, "
                 f"last_product_id bigint, {DELETED_COLUMN} boolean")
HOURS_SCHEMA = "product_id bigint, views_by_hour array<bigint>"


class _Numbered(StatefulProcessor):
    """Passes everything to another processor and numbers its results, so that the last one of a key can be told."""

    def __init__(self, inner: StatefulProcessor):
        self._inner = inner

    def init(self, handle) -> None:
        self._count = itertools.count()
        self._inner.init(handle)

    def _number(self, results: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in results:
            yield rows.assign(_order=[next(self._count) for _ in range(len(rows))])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        return self._number(self._inner.handleInputRows(key, rows, timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._number(self._inner.handleExpiredTimer(key, timerValues, expiredTimerInfo))

    def close(self) -> None:
        self._inner.close()


def run_processor(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str,
                  table: str, checkpoint: str, **trigger):
    """Keep a table of a caller's stateful processor: per key, the last row that it gave.

    ``rows`` needs a watermark. Event-time timers are due once it passes them, also for keys without new
    rows; rows behind it are left out. ``schema`` names the result's columns, keys included. A row that
    is marked in a column ``_deleted`` removes its key from the table (see ``tables.read_latest``).
    """
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    results = rows.groupBy(*keys).transformWithStateInPandas(
        _Numbered(processor), f"{schema}, _order bigint", "update", "EventTime")
    values = [c for c in results.columns if c not in (*keys, "_order")]

    def write(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy(*keys).agg(F.max_by(F.struct(*values), "_order").alias("r"))
        write_batch(last.select(*keys, "r.*"), table, batch_id)
    conf.set(STATE_STORE, ROCKSDB)  # the only store that keeps timers
    try:
        return run_stream(results.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


class ActiveBrowsers(StatefulProcessor):
    """Keeps each browser's views that the watermark has not passed, and drops them one after another as it does.

    The state holds these views by record, so that repeated deliveries count once.
    """

    def init(self, handle) -> None:
        self._handle = handle
        self._state = handle.getValueState("views", "views binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        views = self._views()
        for frame in rows:
            for topic, partition, offset, us, product in zip(
                    frame["topic"], frame["partition"], frame["offset"], frame["ts_us"], frame["product"], strict=True):
                views[us, topic, partition, offset] = product
        return self._keep(key, views, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._keep(key, self._views(), timerValues)

    def close(self) -> None:
        pass

    def _views(self) -> dict:
        return pickle.loads(self._state.get()[0]) if self._state.exists() else {}

    def _keep(self, key, views: dict, timerValues) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        views = {place: product for place, product in views.items() if place[0] > passed}
        last = max(views, default=None)
        if views:
            self._state.update((pickle.dumps(views),))
            self._handle.registerTimer(-(-min(views)[0] // 1000))
        else:
            self._state.clear()
        product = views[last] if views else None
        yield pd.DataFrame({
            "browser_hash": [key[0]], "recent_views": [len(views)],
            "last_view_ts": pd.to_datetime([last[0] if views else None], unit="us"),
            "last_product_id": pd.array([None if pd.isna(product) else int(product)], "Int64"),
            DELETED_COLUMN: [not views]})


def active_browsers(records: DataFrame, table: str, checkpoint: str, minutes: int = 30, **trigger):
    """Keep the table of browsers with a view in the last ``minutes`` before the latest record of any kind.

    The watermark is set on all records, before any are left out, and trails the latest one by ``minutes``. So
    a view is recent as long as the watermark has not passed it.
    """
    timed = records.withWatermark("timestamp", f"{minutes} minutes")
    views = decode.decoded_rows(timed, F.col("is_view") & F.col("browser_hash").isNotNull()).select(
        *RECORD_KEY, "ts", F.unix_micros("ts").alias("ts_us"), "browser_hash",
        F.col("product_id").cast("string").alias("product"))  # as text, since a whole number may be missing
    return run_processor(views, ["browser_hash"], ActiveBrowsers(), ACTIVE_SCHEMA, table, checkpoint, **trigger)


def fold_stream(rows: DataFrame, keys: list[str], initial: Callable[[tuple], tuple],
                step: Callable[[tuple, dict, tuple], tuple], schema: str, table: str, checkpoint: str, **trigger):
    """Keep a caller's fold over each key's rows in a table.

    ``initial(key)`` gives a key's first value and ``step(key, row, value)`` the next one, both as tuples of the
    columns in ``schema`` that follow the keys. Rows are taken as they arrive, each record once. A key's rows pass
    through one task, batch by batch, as a free step can't be split.
    """
    columns = [f.split()[0] for f in schema.replace("`", "").split(", ")]

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        value = pickle.loads(state.get[0]) if state.exists else initial(key)
        for frame in frames:
            for row in frame.to_dict("records"):
                value = step(key, row, value)
        state.update((pickle.dumps(value),))
        yield pd.DataFrame([[*key, *value]], columns=columns)

    folded = rows.dropDuplicates(RECORD_KEY).groupBy(*keys).applyInPandasWithState(
        fold, schema, "value binary", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return run_stream(folded.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def _no_hours(product: tuple) -> tuple:
    return ([0] * 24,)


def _add_hour(product: tuple, view: dict, so_far: tuple) -> tuple:
    so_far[0][view["hour"]] += 1
    return so_far


def views_by_hour(records: DataFrame, table: str, checkpoint: str, **trigger):
    """Keep each product's views by hour of the day (UTC), as a fold."""
    views = decode.decoded_rows(records, F.col("is_view") & F.col("product_id").isNotNull()).select(
        *RECORD_KEY, "product_id", F.pmod(F.floor(F.unix_micros("ts") / 3_600_000_000), F.lit(24)).alias("hour"))
    return fold_stream(views, ["product_id"], _no_hours, _add_hour, HOURS_SCHEMA, table, checkpoint, **trigger)
