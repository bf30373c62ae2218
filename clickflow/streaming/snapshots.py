"""Streaming count snapshots: every product's cumulative view count at each
event-time tick, emitted once the stream's event time passes the tick.

Stream time is the greatest record timestamp seen so far, over records of
every kind. A micro-batch emits the ticks T with last emitted < T <= stream
time. The job's state lives in three tables written per micro-batch:
- the counts as of the last emitted tick;
- the views whose first tick is still ahead (pending buckets);
- the last emitted tick;
- the committed position per topic partition, which filters out redelivered records.

A replayed batch rewrites its own folders from the same earlier state. A view
that arrives after its tick was emitted counts from the next emitted tick on;
emitted ticks are never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, products
from .distinct import distinct_stream
from .jobs import commit_positions
from .tables import BATCH_COLUMN, read_batch, read_batches, run_stream, write_batch

SNAPSHOT_SCHEMA = "tick timestamp, product_id bigint, view_count bigint"
TOTALS_SCHEMA = "product_id bigint, view_count bigint"
PENDING_SCHEMA = "product_id bigint, bucket bigint, n bigint"
CLOCK_SCHEMA = "last_tick bigint"


def product_count_snapshots(spark: SparkSession, records: DataFrame, snapshots_table: str,
                            state_folder: str, checkpoint: str, interval_seconds: int = 5, **trigger):
    """Emit every product's cumulative count at each tick the stream's time passes."""
    step = interval_seconds * 1_000_000
    totals_t, pending_t, clock_t, positions_t = (
        f"{state_folder}/{n}" for n in ("totals", "pending", "clock", "positions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bounds = batch.select(F.unix_micros(F.min("timestamp")).alias("lo"),
                              F.unix_micros(F.max("timestamp")).alias("hi")).first()
        if bounds["hi"] is None:
            batch.unpersist()
            return
        # The clock is written by every batch, also when no view is pending, so it
        # names the batch that holds the current state.
        clock = (read_batches(spark, clock_t, CLOCK_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
                 .orderBy(F.desc(BATCH_COLUMN)).first())
        before = clock[BATCH_COLUMN] if clock else -1
        prev_last = clock["last_tick"] if clock else (bounds["lo"] // step) * step
        last = max(prev_last, (bounds["hi"] // step) * step)
        views = decode.decoded_rows(batch, F.col("is_view")).select("product_id", "ts")
        combined = (read_batch(spark, pending_t, PENDING_SCHEMA, before)
                    .unionByName(products.view_buckets(views, interval_seconds))
                    .groupBy("product_id", "bucket").agg(F.sum("n").alias("n")))
        # Views whose first tick was already emitted count from the next tick on.
        first = prev_last + step
        placed = combined.withColumn("bucket", F.greatest(F.col("bucket"), F.lit(first)))
        base = read_batch(spark, totals_t, TOTALS_SCHEMA, before).select(
            "product_id", F.lit(first).cast("bigint").alias("bucket"), F.col("view_count").alias("n"))
        due = (placed.where(F.col("bucket") <= last).unionByName(base)
               .groupBy("product_id", "bucket").agg(F.sum("n").cast("bigint").alias("n"))
               .persist())
        if last >= first:
            write_batch(products.snapshots_between(due, F.lit(first), F.lit(last), interval_seconds),
                        snapshots_table, batch_id)
        write_batch(due.groupBy("product_id").agg(F.sum("n").cast("bigint").alias("view_count")),
                    totals_t, batch_id)
        write_batch(placed.where(F.col("bucket") > last)
                    .select("product_id", "bucket", F.col("n").cast("bigint").alias("n")),
                    pending_t, batch_id)
        write_batch(spark.createDataFrame([(last,)], CLOCK_SCHEMA), clock_t, batch_id)
        commit_positions(batch, positions_t, batch_id)
        due.unpersist()
        batch.unpersist()

    return run_stream(distinct_stream(records).writeStream.foreachBatch(write), checkpoint, **trigger)
