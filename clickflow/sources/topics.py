"""Topic tables: one row per delivered record, as a topic reader delivers it.

A topic is stored as Parquet rows of the envelope schema. The same record can
be delivered more than once; rows equal in (topic, partition, offset) are
copies, so every job identifies a record by that key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, `partition` int, `offset` bigint, "
    "timestamp timestamp, timestampType int"
)

RECORD_KEY = ["topic", "partition", "offset"]

# Order used wherever "first", "latest" or "running" is defined over records of
# several partitions: event time, then position.
RECORD_ORDER = ["ts", "topic", "partition", "offset"]

LOG_RECORDS = "log_records"
PRODUCT_RECORDS = "product_records"
CONSUMER_COMMITS = "consumer_commits"
LOGIN_FAILURE_BATCHES = "login_failure_batches"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one exported table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: repeated deliveries of (topic, partition, offset) count once.

    Apply it after narrowing projections and filters, so the shuffle that
    de-duplicates carries as few bytes as possible; copies are identical, so
    they pass or fail any row filter together. Whole rows are compared: that
    takes hash aggregation alone, where a grouping on the record key would
    sort the log to carry text along.
    """
    return records.distinct()


def read_topic_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None,
                      topics: str | None = None) -> DataFrame:
    """A topic folder of envelope Parquet files as a stream, from the earliest file.

    With ``file_glob``, only tables of that name in the folder are read, each one file or
    a folder of files. ``topics`` names the topics to read, separated by commas; by default all are read.

    The file source plays the part of a topic subscription: each micro-batch
    takes files not yet seen, and the checkpoint records which were read.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only by a pattern, so the name is written as one.
    records = reader.parquet(os.path.join(path, f"{{{file_glob}}}") if file_glob else path)
    return records if topics is None else records.where(F.col("topic").isin(topics.split(",")))
