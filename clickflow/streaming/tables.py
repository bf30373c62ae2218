"""Upsert tables kept as one folder of changed rows per micro-batch.

A micro-batch writes the rows it changed to ``<table>/batch_id=<n>``
(overwriting that folder when the batch is replayed). The current table is
the latest written row per key; a row marked deleted removes its key. Reading
is one aggregation over the key, so the table can be read while the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "_deleted"
# Batches from one full copy of a table to the next, for tables that the job itself reads back.
FULL_EVERY = 20


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to the table, replacing a replayed batch."""
    rows.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All written rows, with the batch id; empty when nothing was written yet."""
    try:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """An append-only table: every row written by every batch."""
    return read_batches(spark, table, schema).drop(BATCH_COLUMN)


def read_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """The rows one batch wrote."""
    return (read_batches(spark, table, schema).where(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN))


def read_latest(spark: SparkSession, table: str, schema: str, keys: list[str],
                before: int | None = None) -> DataFrame:
    """An upsert table: per key, the row of the latest batch, unless deleted.

    ``before`` gives a table kept by ``write_changes`` as it stood before that
    batch, from the latest full copy and the changes since.
    """
    rows = read_batches(spark, table, schema)
    if before is not None:
        full = max(0, before - 1) // FULL_EVERY * FULL_EVERY
        rows = rows.where((F.col(BATCH_COLUMN) >= full) & (F.col(BATCH_COLUMN) < before))
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    if not values:
        return rows.select(*keys).distinct()
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    out = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    if DELETED_COLUMN in values:
        out = out.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return out


def write_changes(changed: DataFrame, table: str, schema: str, keys: list[str],
                  batch_id: int) -> None:
    """Write the rows that a batch changed and, every ``FULL_EVERY`` batches, all others
    too, so that reading the table back never takes more than that many batches."""
    if batch_id and batch_id % FULL_EVERY == 0:
        earlier = read_latest(changed.sparkSession, table, schema, keys, before=batch_id)
        changed = changed.unionByName(earlier.join(changed.select(*keys), keys, "left_anti"))
    write_batch(changed, table, batch_id)


def run_stream(stream_writer, checkpoint: str, **trigger):
    """Start a stream writer. Without a trigger it takes everything available now,
    and its end is awaited; with one (the arguments of ``DataStreamWriter.trigger``)
    the running query is returned at once.

    A new query takes its number of state partitions from the session's shuffle
    partitions and keeps it in the checkpoint, so set that for the cluster's full size.
    """
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        query.awaitTermination()
    return query
