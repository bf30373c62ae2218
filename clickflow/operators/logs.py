"""Consumer-side views of the log topic: audit listings, replay from an
offset, partition positions, restarting a group from its commits, consumer
lag, late arrivals and exported failed-login batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codec import time_of_day, utf8_text
from ..sources.topics import distinct_records
from .running import Measure, running_aggregates

AUDIT_COLUMNS = ["topic", "partition", "offset", "ts", "time_of_day", "value_text"]
ONE_DAY_MS = 86_400_000
# Offsets per slice when scanning a partition in offset order; bounds the rows
# one task sorts however large a topic partition grows.


def log_audit(records: DataFrame) -> DataFrame:
    """Every distinct record with its position, UTC time of day and value text."""
    return distinct_records(records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        time_of_day(F.col("timestamp")).alias("time_of_day"),
        utf8_text(F.col("value")).alias("value_text"))


def log_replay(records: DataFrame, start_offset: int = 2) -> DataFrame:
    """Records at or after ``start_offset`` on every topic partition."""
    return log_audit(records.where(F.col("offset") >= start_offset))


def log_positions(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct record count, offset range and next offset."""
    per_partition = records.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("record_count"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return per_partition.withColumn("next_offset", F.col("last_offset") + 1)


def group_positions(commits: DataFrame) -> DataFrame:
    """Latest committed position per (group, topic, partition): greatest
    commit_time, ties to the greater offset."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("c"))
    return latest.select("group_id", "topic", "partition",
                         F.col("c.committed_offset").alias("position"),
                         F.col("c.commit_time").alias("last_commit_time"))


def resume_from_commits(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records a restarted group reads: those at or after its committed position;
    partitions it never committed are read whole.

    The position table has one row per topic partition, so it is broadcast;
    a hot partition is never gathered into one join task.
    """
    positions = (group_positions(commits.where(F.col("group_id") == group_id))
                 .select("topic", "partition", "position"))
    joined = records.join(F.broadcast(positions), ["topic", "partition"], "left")
    kept = joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
    return log_audit(kept.drop("position"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the end of each partition.

    Committed positions cut each partition into ranges. Every record is counted
    once, in its range, and the counts are then summed from the end of the
    partition back to each position, however many groups read it.
    """
    positions = group_positions(commits)
    partition = ["topic", "partition"]
    marks = positions.groupBy(*partition).agg(F.collect_set("position").alias("marks"))
    keys = distinct_records(records.select("topic", "partition", "offset"))
    # The greatest committed position at or before the record.
    reached = F.array_max(F.filter("marks", lambda mark: mark <= F.col("offset")))
    ranges = (keys.join(marks, partition).groupBy(*partition, reached.alias("position"))
              .agg(F.count("*").alias("n"), F.max("offset").alias("last")))
    starts = positions.select(*partition, "position", F.lit(0).cast("bigint").alias("n"),
                              F.lit(None).cast("bigint").alias("last"))
    per_position = (ranges.unionByName(starts).groupBy(*partition, "position")
                    .agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    whole = Window.partitionBy(*partition)
    behind = per_position.select(
        *partition, "position", F.sum("n").over(whole.orderBy(F.desc("position"))).alias("record_lag"),
        (F.max("last").over(whole) + 1).alias("end_offset"))
    return positions.join(behind, [*partition, "position"]).select(
        "group_id", *partition, "position", "last_commit_time", "end_offset",
        (F.col("end_offset") - F.col("position")).alias("offset_lag"), "record_lag")


def late_log_records(records: DataFrame, allowance_ms: int = ONE_DAY_MS) -> DataFrame:
    """Records stamped below the greatest time of an earlier offset of their partition.

    The running max is taken per topic partition in offset order; a hot
    partition is spread over many tasks.
    """
    keyed = distinct_records(records.select("topic", "partition", "offset",
                                            F.col("timestamp").alias("ts")))
    scanned = running_aggregates(
        keyed, ["topic", "partition"], ["offset"],
        [Measure("prior_max", "max", F.col("ts"))], include_current=False)
    lag_ms = ((F.unix_micros("prior_max") - F.unix_micros("ts")) / 1000).cast("bigint")
    return (scanned.where(F.col("ts") < F.col("prior_max"))
            .select("topic", "partition", "offset", "ts", lag_ms.alias("lag_ms"))
            .withColumn("beyond_allowance", F.col("lag_ms") > allowance_ms))


# A date, a time and a zone; a cast alone would also complete parts of a date.
ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?"
               r"(Z|[+-]\d{2}(:?\d{2})?)\z")


def login_batch_events(batches: DataFrame) -> DataFrame:
    """One row per non-null failed-login event of each exported file, with its
    0-based position in the file's list."""
    exploded = batches.select("file_name", F.posexplode("loginFailedEvents").alias("position", "e"))
    e = F.col("e")
    return exploded.where(e.isNotNull()).select(
        "file_name", F.col("position").cast("int").alias("position"),
        e["HOSTNAME"].alias("hostname"), e["@version"].alias("version"),
        e["level"].alias("level"), e["logger_name"].alias("logger_name"),
        e["appName"].alias("app_name"), e["appVersion"].alias("app_version"),
        e["thread_name"].alias("thread_name"), e["message"].alias("message"),
        e["remoteIP"].alias("remote_ip"),
        F.when(F.col("e.`@timestamp`").rlike(ISO_INSTANT),
               F.col("e.`@timestamp`").try_cast("timestamp")).alias("event_time"),
        e["host"].alias("host"), e["port"].alias("port"))
