"""Streaming jobs run over the exported tables, as a topic subscription would
deliver them, to the end of the available input.

Each function reads the topic table of ``tables_dir`` as a stream, runs the
job with a fresh checkpoint and output folders below the session's
checkpoint root, and returns the job's output table. The same job functions
in ``clickflow.streaming`` run continuously against a live topic folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.topics import LOG_RECORDS, PRODUCT_RECORDS, read_topic_stream
from ..streaming import alerts, jobs, processors, requests, snapshots
from ..streaming.tables import read_appended, read_latest


# Files per micro-batch for the consumer jobs, which read in bounded batches.
CONSUMER_FILES_PER_BATCH = 1


def _log_stream(spark: SparkSession, tables_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic_stream(spark, tables_dir, f"{LOG_RECORDS}.parquet",
                             max_files_per_trigger=max_files_per_trigger)


def _folders(spark: SparkSession, name: str, *parts: str) -> list[str]:
    root = run_folder(spark, name)
    return [os.path.join(root, p) for p in parts]


def stream_decode_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded, rejected, cp = _folders(spark, "decode-stream", "decoded", "rejected", "checkpoint")
    jobs.ingest_decoded(_log_stream(spark, tables_dir), decoded, rejected, cp)
    return read_appended(spark, decoded, jobs.DECODED_SCHEMA)


def consumer_group_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit, positions, cp = _folders(spark, "group-audit", "audit", "positions", "checkpoint")
    jobs.consumer_group_audit(_log_stream(spark, tables_dir, CONSUMER_FILES_PER_BATCH),
                              audit, positions, cp)
    return read_appended(spark, audit, jobs.AUDIT_SCHEMA)


def replay_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit, positions, cp = _folders(spark, "replay", "audit", "positions", "checkpoint")
    jobs.replay_consumer(_log_stream(spark, tables_dir, CONSUMER_FILES_PER_BATCH),
                         audit, positions, cp, start_offset=2)
    return read_appended(spark, audit, jobs.AUDIT_SCHEMA)


def _run_product_counts(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    counts, cp = _folders(spark, "product-counts", "counts", "checkpoint")
    jobs.product_view_counts(_log_stream(spark, tables_dir), counts, cp)
    return counts, cp


def stream_product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, _ = _run_product_counts(spark, tables_dir)
    return read_latest(spark, counts, jobs.COUNTS_SCHEMA, ["product_id"])


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-product counts read from a counter job's saved state, without touching the job.

    The checkpoint's state metadata names the aggregation's operator; its
    state rows hold the product id as key and the count as value.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    # One row per stateful operator of the job: a handful of rows.
    op = (meta.where(F.col("operatorName") == "stateStoreSave")
          .select("operatorId").distinct().collect()[0][0])
    state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    count_field = state.schema["value"].dataType.names[0]
    return state.select(F.col("key.product_id").alias("product_id"),
                        F.col("value").getField(count_field).cast("bigint").alias("view_count"))


def state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, cp = _run_product_counts(spark, tables_dir)
    return read_count_state(spark, cp)


def stream_named_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    named, cp = _folders(spark, "named-counts", "named", "checkpoint")
    catalogue = read_topic_stream(spark, tables_dir, f"{PRODUCT_RECORDS}.parquet")
    jobs.named_product_counts(_log_stream(spark, tables_dir), catalogue, named, cp)
    return read_latest(spark, named, jobs.NAMED_COUNTS_SCHEMA, ["product_id"])


def stream_captcha_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    status, cp = _folders(spark, "captcha-status", "status", "checkpoint")
    jobs.captcha_status(_log_stream(spark, tables_dir), status, cp)
    return read_latest(spark, status, jobs.STATUS_SCHEMA, ["browser_hash"])


def stream_browser_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    activity, cp = _folders(spark, "browser-activity", "activity", "checkpoint")
    jobs.browser_activity(_log_stream(spark, tables_dir), activity, cp)
    return read_latest(spark, activity, jobs.ACTIVITY_SCHEMA, ["browser_hash", "window_start"])


def stream_deduped_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped, cp = _folders(spark, "deduped-views", "deduped", "checkpoint")
    jobs.deduped_views(_log_stream(spark, tables_dir), deduped, cp)
    return read_appended(spark, deduped, jobs.DEDUPED_SCHEMA)


def stream_unique_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    unique, cp = _folders(spark, "unique-views", "unique", "checkpoint")
    jobs.unique_product_views(_log_stream(spark, tables_dir), unique, cp)
    return read_latest(spark, unique, jobs.UNIQUE_SCHEMA, ["product_id", "window_start"])


def stream_catalogue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, cp = _folders(spark, "catalogue-table", "products", "checkpoint")
    source = read_topic_stream(spark, tables_dir, f"{PRODUCT_RECORDS}.parquet")
    jobs.catalogue_table(source, table, cp)
    return read_latest(spark, table, jobs.CATALOGUE_SCHEMA, ["product_id"])


def stream_captcha_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic, cp = _folders(spark, "captcha-topic", "captchaStream", "checkpoint")
    jobs.captcha_topic(_log_stream(spark, tables_dir), topic, cp)
    return read_appended(spark, topic, jobs.CAPTCHA_TOPIC_SCHEMA)


def stream_captcha_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, v, s, cp = _folders(spark, "captcha-alerts", "alerts", "verified", "status", "checkpoint")
    alerts.captcha_alerts(_log_stream(spark, tables_dir), a, v, s, cp)
    return alerts.read_alert_tables(spark, a, v, s)[0]


def stream_captcha_alerts_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic, counts, a, cp = _folders(spark, "captcha-lookup", "captchaStream", "counts",
                                    "alerts", "checkpoint")
    alerts.captcha_alerts_lookup(spark, _log_stream(spark, tables_dir), topic, counts, a, cp)
    return read_appended(spark, a, alerts.ALERT_SCHEMA)


def stream_product_count_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, state, cp = _folders(spark, "count-snapshots", "snapshots", "state", "checkpoint")
    snapshots.product_count_snapshots(spark, _log_stream(spark, tables_dir), table, state, cp)
    return read_appended(spark, table, snapshots.SNAPSHOT_SCHEMA)


def stream_captcha_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a text file per alerted browser, as the action."""
    a, v, s, sent, files, cp = _folders(spark, "captcha-requests", "alerts", "verified", "status",
                                        "requests", "texts", "checkpoint")
    requests.captcha_requests(_log_stream(spark, tables_dir), requests.RequestFiles(files), a, v, s, sent, cp)
    return requests.read_requests(spark, sent)


def stream_active_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, cp = _folders(spark, "active-browsers", "browsers", "checkpoint")
    processors.active_browsers(_log_stream(spark, tables_dir), table, cp)
    return read_latest(spark, table, processors.ACTIVE_SCHEMA, ["browser_hash"])


def stream_keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's views by hour of the day, over both log topics."""
    table, cp = _folders(spark, "views-by-hour", "hours", "checkpoint")
    records = read_topic_stream(spark, tables_dir, f"{LOG_RECORDS}.parquet", topics="logs,logs-eu")
    processors.views_by_hour(records, table, cp)
    return read_latest(spark, table, processors.HOURS_SCHEMA, ["product_id"])
