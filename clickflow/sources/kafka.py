"""Kafka topics as envelope rows, for every job that takes records.

Needs Spark's Kafka connector (``spark-sql-kafka-0-10``) on the class path. ``options`` are passed on to
it, such as ``**{"kafka.security.protocol": "SSL"}`` or ``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _subscribed(reader, servers: str, topics: str, options: dict) -> DataFrame:
    records = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
               .options(**{"startingOffsets": "earliest", **options}).load())
    return records.select(*ENVELOPE_COLUMNS)


def read_kafka(spark: SparkSession, servers: str, topics: str, **options) -> DataFrame:
    """All records that the topics, separated by commas, hold now."""
    return _subscribed(spark.read, servers, topics, options)


def read_kafka_stream(spark: SparkSession, servers: str, topics: str, **options) -> DataFrame:
    """The topics as a stream, from the earliest record or, after a restart, from the checkpoint."""
    return _subscribed(spark.readStream, servers, topics, options)


def write_kafka(records: DataFrame, servers: str, **options) -> None:
    """Send keyed records (key, value, topic). A task that is run again sends its records again."""
    (records.select("key", "value", "topic").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).options(**options).save())
