"""Running aggregates against a direct scan in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickflow.operators.running import Measure, running_aggregates


def test_matches_direct_scan_with_a_hot_key(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(3000):
        # Key "hot" holds two thirds of the rows and spans many ranges.
        key = "hot" if rng.random() < 0.66 else f"k{rng.randint(0, 20)}"
        ts = base + dt.timedelta(milliseconds=rng.randint(0, 600_000))
        rows.append((key, ts, i, rng.random() < 0.3, rng.randint(0, 100)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, flag boolean, v long")
    got = running_aggregates(
        df, ["k"], ["ts", "seq"],
        [Measure("n", "sum", F.lit(1).cast("bigint")),
         Measure("flags", "max", F.col("flag").cast("int")),
         Measure("top", "max", F.col("v"))]).collect()
    expected = {}
    state = {}
    for k, ts, seq, flag, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        n, flags, top = state.get(k, (0, 0, None))
        n, flags, top = n + 1, max(flags, int(flag)), v if top is None else max(top, v)
        state[k] = (n, flags, top)
        expected[seq] = (n, flags, top)
    assert {r.seq: (r.n, r.flags, r.top) for r in got} == expected


def test_exclusive_frame(spark):
    rows = [("p", o, o % 7) for o in range(200)]
    df = spark.createDataFrame(rows, "k string, offset long, v long").withColumn(
        "ts", F.timestamp_seconds(F.col("offset")))
    got = running_aggregates(df, ["k"], ["offset"], [Measure("prior", "max", F.col("v"))],
                             include_current=False)
    by_offset = {r.offset: r.prior for r in got.collect()}
    assert by_offset[0] is None
    assert all(by_offset[o] == max(v for _, off, v in rows if off < o) for o in range(1, 200))


def test_one_key_in_one_instant_is_spread(spark):
    """No task gets much more than its share of a key, even if all of its rows have the same time."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        df = spark.range(20_000).select(F.lit("k").alias("k"), F.lit(0).alias("ts"), F.col("id").alias("seq"))
        got = running_aggregates(df, ["k"], ["ts", "seq"], [Measure("n", "sum", F.lit(1).cast("bigint"))])
        sizes = got.groupBy(F.spark_partition_id()).count().toDF("task", "rows").collect()
        assert got.where("n <> seq + 1").count() == 0
        assert sum(r.rows for r in sizes) == 20_000 and max(r.rows for r in sizes) < 12_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
