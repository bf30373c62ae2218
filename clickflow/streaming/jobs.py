"""Streaming jobs: decode ingest, consumer audit and replay, running counts,
windowed counts with late data, de-duplication, the catalogue table and the
captcha topic.

Every job takes a streaming DataFrame of topic records (see
``sources.topics.read_topic_stream``), the folders of its output tables and
its checkpoint folder, and runs until the input available now is consumed.
With a trigger, such as ``processingTime="10 seconds"``, it keeps running instead.
Stopping and restarting a job on the same checkpoint continues where it
left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import time_of_day, utf8_text
from ..operators import captcha, catalogue, decode, products
from ..sources.topics import RECORD_KEY
from .distinct import distinct_stream
from .tables import DELETED_COLUMN, read_batches, run_stream, write_batch

DECODED_SCHEMA = ("topic string, `partition` int, `offset` bigint, ts timestamp, "
                  "event_id bigint, logger_name string, product_id bigint, browser_hash string")
REJECTED_SCHEMA = ("topic string, `partition` int, `offset` bigint, ts timestamp, "
                   "value binary, reason string")
AUDIT_SCHEMA = ("topic string, `partition` int, `offset` bigint, ts timestamp, "
                "time_of_day string, value_text string")
POSITIONS_SCHEMA = "topic string, `partition` int, next_offset bigint"
COUNTS_SCHEMA = "product_id bigint, view_count bigint"
NAMED_COUNTS_SCHEMA = "product_id bigint, product_name string, view_count bigint, label string"
STATUS_SCHEMA = "browser_hash string, view_count bigint, verified boolean, status bigint"
ACTIVITY_SCHEMA = ("browser_hash string, window_start timestamp, window_end timestamp, "
                   "view_count bigint")
DEDUPED_SCHEMA = ("topic string, `partition` int, `offset` bigint, ts timestamp, "
                  "product_id bigint, browser_hash string, bucket_start timestamp")
UNIQUE_SCHEMA = ("product_id bigint, window_start timestamp, window_end timestamp, "
                 "view_count bigint")
CATALOGUE_SCHEMA = (f"product_id bigint, product_name string, updated_at timestamp, "
                    f"{DELETED_COLUMN} boolean")
CAPTCHA_TOPIC_SCHEMA = ("key binary, value binary, topic string, source_topic string, "
                        "source_partition int, source_offset bigint, ts timestamp")


def commit_positions(records: DataFrame, positions_table: str, batch_id: int) -> None:
    """Commit the next offset of every topic partition the batch read."""
    write_batch(records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")), positions_table, batch_id)


def _has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a checkpoint on any storage has a finished micro-batch."""
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(checkpoint, "commits")
    storage = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(commits) and any(
        status.getPath().getName().isdigit() for status in storage.listStatus(commits))


def ingest_decoded(records: DataFrame, decoded_table: str, rejected_table: str,
                   checkpoint: str, positions_table: str | None = None, **trigger):
    """Decode the log continuously into a decoded-events table and a rejects table.

    The next offset per topic partition is kept in ``positions_table``, by default
    next to the checkpoint.
    """
    positions = positions_table or f"{checkpoint.rstrip('/')}-positions"
    decoded, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
    rows = decode.parse_records(records).select(
        *decode.DECODED_COLUMNS, F.when(rejected, F.col("value")).alias("value"), "reason")
    # Ids can be null, so they pass the check for repeats as text.
    ids = ["event_id", "product_id"]
    fresh = (distinct_stream(rows.withColumns({c: F.col(c).cast("string") for c in ids}))
             .withColumns({c: F.col(c).cast("bigint") for c in ids}))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        write_batch(parsed.where(decoded).select(*decode.DECODED_COLUMNS), decoded_table, batch_id)
        write_batch(parsed.where(rejected)
                    .select("topic", "partition", "offset", "ts", "value", "reason"),
                    rejected_table, batch_id)
        commit_positions(parsed, positions, batch_id)
        parsed.unpersist()
    return run_stream(fresh.writeStream.foreachBatch(write), checkpoint, **trigger)


def _audit_rows(batch: DataFrame) -> DataFrame:
    return batch.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                        time_of_day(F.col("timestamp")).alias("time_of_day"),
                        utf8_text(F.col("value")).alias("value_text"))


def consumer_group_audit(records: DataFrame, audit_table: str, positions_table: str,
                         checkpoint: str, **trigger):
    """Audit every record once and commit the next offset per partition each batch.

    Source progress is saved in the checkpoint, so a restart resumes from the
    committed positions; a replayed batch overwrites its own audit rows.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        write_batch(_audit_rows(fresh), audit_table, batch_id)
        commit_positions(fresh, positions_table, batch_id)
        fresh.unpersist()
    return run_stream(distinct_stream(records).writeStream.foreachBatch(write), checkpoint, **trigger)


def replay_consumer(records: DataFrame, audit_table: str, positions_table: str,
                    checkpoint: str, start_offset: int = 2, **trigger):
    """Like the audit consumer, but a new run starts every partition at ``start_offset``.

    The start offset applies only when the checkpoint has no saved progress;
    a restart continues from its saved progress instead.
    """
    source = records if _has_progress(records.sparkSession, checkpoint) else records.where(F.col("offset") >= start_offset)
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        write_batch(_audit_rows(fresh), audit_table, batch_id)
        commit_positions(fresh, positions_table, batch_id)
        fresh.unpersist()
    return run_stream(distinct_stream(source).writeStream.foreachBatch(write), checkpoint, **trigger)


def committed_positions(spark, positions_table: str) -> DataFrame:
    """The committed next offset per topic partition: the highest committed by any batch."""
    return (read_batches(spark, positions_table, POSITIONS_SCHEMA)
            .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))


def decoded_stream(records: DataFrame, where: Column, *columns: str, keep_positions: bool = False) -> DataFrame:
    """Some columns of a stream's decoded rows, one row per record.

    With ``keep_positions``, all other records stay as well, with their positions alone.
    """
    return distinct_stream(decode.decoded_rows(records, where, keep_positions).select(*RECORD_KEY, *columns))


def product_view_counts(records: DataFrame, counts_table: str, checkpoint: str, **trigger):
    """Keep an all-time view count per product; each batch upserts the changed counts."""
    views = decoded_stream(records, F.col("is_view") & F.col("product_id").isNotNull(), "product_id")
    counts = views.groupBy("product_id").agg(F.count("*").alias("view_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_table, batch_id)
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def named_product_counts(records: DataFrame, product_records: DataFrame, named_table: str,
                         checkpoint: str, **trigger):
    """Keep labelled product counts current from the log and the catalogue topic.

    Both topics feed one aggregation per product, which keeps its count and its latest
    catalogue record by (timestamp, partition, offset). A change on either side writes the
    product's row anew, so renames, deletions and re-additions need no further view.
    """
    views = decoded_stream(records, F.col("is_view") & F.col("product_id").isNotNull(), "product_id")
    name = F.struct("updated_at", "partition", "offset", "product_name")
    names = catalogue.catalogue_records(product_records).select(
        "product_id", F.lit(0).cast("bigint").alias("views"), name.alias("name"))
    both = names.unionByName(views.select(
        "product_id", F.lit(1).cast("bigint").alias("views"),
        F.lit(None).cast(names.schema["name"].dataType).alias("name")))
    counts = both.groupBy("product_id").agg(F.sum("views").alias("view_count"),
                                            F.max("name").alias("name"))

    def write(batch: DataFrame, batch_id: int) -> None:
        latest, count = F.col("name.product_name"), F.col("view_count")
        write_batch(batch.where(count > 0).select(
            "product_id", latest.alias("product_name"), "view_count",
            products.product_label(latest, count).alias("label")), named_table, batch_id)
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def captcha_status(records: DataFrame, status_table: str, checkpoint: str, **trigger):
    """Keep each browser's captcha status; each batch upserts the changed browsers."""
    events = decoded_stream(
        records, (F.col("is_view") | F.col("is_verification")) & F.col("browser_hash").isNotNull(),
        "browser_hash", "is_view", "is_verification")
    status = events.groupBy("browser_hash").agg(
        F.count_if("is_view").alias("view_count"),
        F.bool_or("is_verification").alias("verified"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("view_count") > 0).select(
            "browser_hash", "view_count", "verified",
            F.when(F.col("verified"), F.lit(0).cast("bigint"))
            .otherwise(F.col("view_count")).alias("status")), status_table, batch_id)
    return run_stream(status.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def browser_activity(records: DataFrame, activity_table: str, checkpoint: str,
                     size_seconds: int = 5, slide_seconds: int = 2, **trigger):
    """Per-browser hopping-window counts that take in views however late.

    Partitions can be days apart, so no common watermark could tell a late view
    from one of a slower partition. Windows stay in the state store instead,
    and no view is dropped.
    """
    views = decoded_stream(records, F.col("is_view") & F.col("browser_hash").isNotNull(),
                           "browser_hash", "ts")
    counts = views.groupBy(
        "browser_hash", F.window("ts", f"{size_seconds} seconds", f"{slide_seconds} seconds")
        .alias("w")).agg(F.count("*").alias("view_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("browser_hash", F.col("w.start").alias("window_start"),
                                 F.col("w.end").alias("window_end"), "view_count"),
                    activity_table, batch_id)
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def _bucketed_first_views(records: DataFrame, bucket_seconds: int) -> DataFrame:
    """One view per (product, browser, bucket), however late it arrives.
    Copies of a record fall into one bucket, so they need no check of their own."""
    views = decode.decoded_rows(records).where(F.col("is_view"))
    bucketed = views.select(
        "topic", "partition", "offset", F.unix_micros("ts").alias("ts_us"),
        "product_id", "browser_hash", F.window("ts", f"{bucket_seconds} seconds").alias("bucket"))
    return bucketed.dropDuplicates(["product_id", "browser_hash", "bucket"])


def deduped_views(records: DataFrame, deduped_table: str, checkpoint: str,
                  bucket_seconds: int = 5, **trigger):
    """Append one view per product, browser and bucket."""
    kept = _bucketed_first_views(records, bucket_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("topic", "partition", "offset",
                                 F.timestamp_micros("ts_us").alias("ts"), "product_id",
                                 "browser_hash", F.col("bucket.start").alias("bucket_start")),
                    deduped_table, batch_id)
    return run_stream(kept.writeStream.outputMode("append").foreachBatch(write), checkpoint, **trigger)


def unique_product_views(records: DataFrame, unique_table: str, checkpoint: str,
                         bucket_seconds: int = 5, window_seconds: int = 15, **trigger):
    """De-duplicate views per bucket, then count them per product and window."""
    kept = _bucketed_first_views(records, bucket_seconds)
    counts = kept.groupBy("product_id", F.window("bucket", f"{window_seconds} seconds").alias("w")) \
        .agg(F.count("*").alias("view_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("product_id", F.col("w.start").alias("window_start"),
                                 F.col("w.end").alias("window_end"), "view_count"),
                    unique_table, batch_id)
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def catalogue_table(product_records: DataFrame, table: str, checkpoint: str, **trigger):
    """Keep the product table current from the catalogue topic.

    The state keeps, per product, the latest record by (timestamp, partition,
    offset); a late-arriving older record never replaces it, and a deletion
    is written as a tombstone that removes the product from the table.
    """
    latest = catalogue.catalogue_records(product_records).groupBy("product_id").agg(
        F.max(F.struct("updated_at", "partition", "offset", "product_name")).alias("r"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("product_id", F.col("r.product_name").alias("product_name"),
                                 F.col("r.updated_at").alias("updated_at"),
                                 F.col("r.product_name").isNull().alias(DELETED_COLUMN)),
                    table, batch_id)
    return run_stream(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def captcha_topic(records: DataFrame, topic_folder: str, checkpoint: str,
                  positions_table: str | None = None, **trigger):
    """Publish each verification to the captcha topic folder, exactly once."""
    positions = positions_table or f"{checkpoint.rstrip('/')}-positions"
    # Records without a browser are not published, but their positions count.
    verifications = decoded_stream(records, F.col("is_verification"), "ts", "browser_hash", keep_positions=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        write_batch(captcha.captcha_topic_records(fresh), topic_folder, batch_id)
        commit_positions(fresh, positions, batch_id)
        fresh.unpersist()
    return run_stream(verifications.writeStream.foreachBatch(write), checkpoint, **trigger)


__all__ = [
    "ingest_decoded", "consumer_group_audit", "replay_consumer", "product_view_counts",
    "named_product_counts", "captcha_status", "browser_activity", "deduped_views",
    "unique_product_views", "catalogue_table", "captcha_topic",
]
