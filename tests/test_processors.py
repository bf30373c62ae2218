"""Callers' own logic in streams: processors with timers, folds and actions, over split input and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from clickflow.operators import decode, products
from clickflow.sources.topics import ENVELOPE_SCHEMA, read_topic_stream
from clickflow.streaming import processors
from clickflow.streaming.processors import active_browsers, fold_stream, run_processor, views_by_hour
from clickflow.streaming.tables import read_latest


@pytest.fixture()
def parts(spark, data_root, scratch):
    """The sf0.001 log in three files, published one after another; the last also repeats rows of the first."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "log_records.parquet"))
    size = -(-table.num_rows // 3)

    def publish(i):
        rows = table.slice(i * size, size)
        os.makedirs(f"{scratch}/logs", exist_ok=True)
        pq.write_table(pa.concat_tables([rows, table.slice(0, 20)]) if i == 2 else rows, f"{scratch}/logs/{i}.parquet")
        return read_topic_stream(spark, f"{scratch}/logs", max_files_per_trigger=1)
    return spark.createDataFrame(table.to_pandas(), ENVELOPE_SCHEMA), publish


def test_active_browsers(spark, parts, scratch):
    log, publish = parts
    for i in range(3):
        active_browsers(publish(i), f"{scratch}/table", f"{scratch}/cp")
    got = {r.browser_hash: (r.recent_views, r.last_view_ts, r.last_product_id)
           for r in read_latest(spark, f"{scratch}/table", processors.ACTIVE_SCHEMA, ["browser_hash"]).collect()}
    clock = log.agg(F.max("timestamp")).first()[0]
    recent = decode.view_events(log).where(F.col("browser_hash").isNotNull() & (F.col("ts") > F.lit(clock) - F.expr("interval 30 minutes")))
    last = F.max_by(F.struct("ts", "product_id"), F.struct("ts", "topic", "partition", "offset"))
    expected = {r.browser_hash: (r.n, r.last.ts, r.last.product_id)
                for r in recent.groupBy("browser_hash").agg(F.count("*").alias("n"), last.alias("last")).collect()}
    assert got == expected and got


def test_a_callers_processor_survives_restarts(spark, scratch):
    class Rows(StatefulProcessor):
        """Counts the rows of each key and says so when the watermark has passed the last one."""

        def init(self, handle):
            self.handle, self.count = handle, handle.getValueState("count", "n long")

        def handleInputRows(self, key, rows, timerValues):
            new = pd.concat(rows)
            n = len(new) + (self.count.get()[0] if self.count.exists() else 0)
            self.count.update((n,))
            self.handle.registerTimer(int(new["ms"].max()))
            yield pd.DataFrame({"k": [key[0]], "n": [n], "over": [False]})

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            yield pd.DataFrame({"k": [key[0]], "n": [self.count.get()[0]], "over": [True]})

        def close(self):
            pass

    seconds = [[("a", 1), ("a", 2), ("b", 3)], [("a", 4), ("c", 60)], [("c", 61)]]
    seen = []
    for i, rows in enumerate(seconds):
        spark.createDataFrame(rows, "k string, s long").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = spark.readStream.schema("k string, s long").parquet(f"{scratch}/in/*").select(
            "k", (F.col("s") * 1000).alias("ms"), F.timestamp_seconds("s").alias("ts"))
        run_processor(stream.withWatermark("ts", "10 seconds"), ["k"], Rows(), "k string, n long, over boolean", f"{scratch}/t", f"{scratch}/cp")
        seen.append({tuple(r) for r in read_latest(spark, f"{scratch}/t", "k string, n long, over boolean", ["k"]).collect()})
    assert seen[0] == {("a", 2, False), ("b", 1, False)}
    assert seen[2] == {("a", 3, True), ("b", 1, True), ("c", 2, False)}


def test_folds_keep_their_values(spark, parts, scratch):
    log, publish = parts
    schema = "product_id bigint, n bigint"
    for i in range(3):
        stream = publish(i)
        views_by_hour(stream, f"{scratch}/hours", f"{scratch}/cp1")
        views = decode.decoded_rows(stream, F.col("is_view") & F.col("product_id").isNotNull())
        fold_stream(views.select("topic", "partition", "offset", "product_id"), ["product_id"], lambda key: (0,), lambda key, row, so_far: (so_far[0] + 1,),
                    schema, f"{scratch}/counts", f"{scratch}/cp2")
    events = decode.view_events(log)
    expected = {r.product_id: r.view_count for r in products.product_view_counts(events).collect()}
    assert {r.product_id: r.n for r in read_latest(spark, f"{scratch}/counts", schema, ["product_id"]).collect()} == expected
    hours = Counter((r.product_id, r.h) for r in events.where("product_id is not null").select("product_id", F.hour("ts").alias("h")).collect())
    got = read_latest(spark, f"{scratch}/hours", processors.HOURS_SCHEMA, ["product_id"]).collect()
    assert {r.product_id: r.views_by_hour for r in got} == {p: [hours[p, h] for h in range(24)] for p in expected}


def test_requests_equal_the_alerts(spark, small_tables):
    from clickflow.plans import batch, streaming
    got = {(r.browser_hash, r.alert_ts, r.view_count, r.request, r.status) for r in streaming.stream_captcha_requests(spark, small_tables).collect()}
    assert got == {(r.browser_hash, r.ts, r.view_count, f"Asking captcha for {r.browser_hash}", "sent") for r in batch.captcha_alerts(spark, small_tables).collect()}
