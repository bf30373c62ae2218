"""The product catalogue, kept as a keyed topic of (product id, name) records.

The key is the product id as 8 big-endian bytes; the value is the name as
UTF-8 and a null value deletes the product. Per product the latest record by
(timestamp, partition, offset) decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import bytes_to_long, long_to_bytes
from ..sources.buckets import BucketedTable, remove_folder
from .running import Measure, running_aggregates

CATALOGUE_TOPIC = "products"
CATALOGUE_COLUMNS = ["product_id", "product_name", "updated_at"]


def catalogue_records(product_records: DataFrame) -> DataFrame:
    """Catalogue records with a valid 8-byte key: product_id, product_name (null
    for a deletion), updated_at, and the position that breaks timestamp ties."""
    return (product_records
            .where(F.octet_length("key") == 8)
            .select(bytes_to_long(F.col("key")).alias("product_id"),
                    F.col("value").cast("string").alias("product_name"),
                    F.col("timestamp").alias("updated_at"),
                    "partition", "offset"))


def latest_per_product(catalogue: DataFrame) -> DataFrame:
    """Latest record per product, deletions included (product_name null).

    ``max`` over (timestamp, partition, offset, ...) is a partial aggregate, so a
    product with many updates never gathers its records in one place, and
    repeated rows need no separate de-duplication: a copy cannot change a max.
    """
    latest = catalogue.groupBy("product_id").agg(
        F.max(F.struct("updated_at", "partition", "offset", "product_name")).alias("r"))
    return latest.select("product_id", F.col("r.product_name").alias("product_name"),
                         F.col("r.updated_at").alias("updated_at"))


def catalogue_latest(product_records: DataFrame) -> DataFrame:
    """Current catalogue: one row per product whose latest record is not a deletion."""
    return (latest_per_product(catalogue_records(product_records))
            .where(F.col("product_name").isNotNull())
            .select(*CATALOGUE_COLUMNS))


def catalogue_history(product_records: DataFrame) -> DataFrame:
    """Every name that a product has carried, from ``valid_from`` until just before ``valid_to``.

    ``valid_to`` is null for names still in use. Of a product's records with the
    same time only the last counts, and one that repeats the current name (or
    deletes a deleted product) changes nothing. Two running aggregates look up the
    record before each record and the change after each change, so a product that
    is renamed all the time is spread over many tasks.
    """
    record = F.struct("updated_at", "product_name")
    versions = catalogue_records(product_records).groupBy("product_id", "updated_at").agg(
        F.max(F.struct("partition", "offset", "product_name"))["product_name"].alias("product_name"))
    changes = running_aggregates(
        versions, ["product_id"], ["updated_at"], [Measure("_before", "max", record)],
        include_current=False).where(~F.col("_before.product_name").eqNullSafe(F.col("product_name")))
    periods = running_aggregates(
        changes.drop("_before"), ["product_id"], [F.desc("updated_at")],
        [Measure("valid_to", "min", F.col("updated_at"))], include_current=False)
    return periods.where(F.col("product_name").isNotNull()).select(
        "product_id", "product_name", F.col("updated_at").alias("valid_from"), "valid_to")


def publish_catalogue(catalogue: DataFrame, topic: str = CATALOGUE_TOPIC) -> DataFrame:
    """Catalogue rows as keyed topic records: 8-byte id key, UTF-8 name value."""
    return catalogue.select(long_to_bytes(F.col("product_id")).alias("key"),
                            F.encode(F.col("product_name"), "UTF-8").alias("value"),
                            F.lit(topic).alias("topic"))


TABLE_SCHEMA = ("product_id bigint, product_name string, updated_at timestamp, "
                "`partition` int, `offset` bigint")


def _latest_rows(rows: DataFrame) -> DataFrame:
    """The latest row per product of TABLE_SCHEMA, by (timestamp, partition, offset)."""
    latest = rows.groupBy("product_id").agg(
        F.max(F.struct("updated_at", "partition", "offset", "product_name")).alias("r"))
    return latest.select("product_id", *[F.col(f"r.{c}").alias(c) for c in rows.columns[1:]])


def merge_catalogue_batch(table: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Merge one batch of catalogue records into a product table (TABLE_SCHEMA).

    The latest record per product decides, by (timestamp, partition, offset),
    whichever batch it came in. Deleted products stay as rows without a name, so
    merging an older batch again can't bring them back.
    """
    return _latest_rows(table.unionByName(catalogue_records(batch_records)))


def current_products(table: DataFrame) -> DataFrame:
    """The products of a merged table that are not deleted."""
    return table.where(F.col("product_name").isNotNull()).select(*CATALOGUE_COLUMNS)


def catalogue_upsert(spark: SparkSession, product_records: DataFrame, table_folder: str,
                     batch_hours: int = 1, buckets: int = 32) -> DataFrame:
    """Maintain a product table by merging the catalogue topic hour by hour.

    Batches are the records of each whole UTC hour (of ``batch_hours``), in time
    order. The topic is read once and laid out by batch. A merge reads its own
    batch and the buckets of the table that hold its products, and rewrites only
    those. ``table_folder`` may hold the table of an earlier run, which is carried
    on; merging records again changes nothing. Returns the current products.
    """
    table = BucketedTable(spark, table_folder, TABLE_SCHEMA, "product_id", buckets)
    changes_folder = f"{table_folder}/changes-{uuid.uuid4().hex}"
    batch = F.floor(F.unix_seconds("updated_at") / (batch_hours * 3600))
    (catalogue_records(product_records).withColumn("batch", batch)
     .hint("rebalance", "batch").write.partitionBy("batch").parquet(changes_folder))
    changes = spark.read.schema(f"{TABLE_SCHEMA}, batch bigint").parquet(changes_folder)
    # One small row per hour that holds records, with at most all names of buckets.
    batches = changes.groupBy("batch").agg(F.collect_set(table.bucket()).alias("touched")).collect()
    for part in sorted(batches):
        news = changes.where(F.col("batch") == part.batch).drop("batch")
        table.replace(_latest_rows(table.read(part.touched).unionByName(news)))
    remove_folder(spark, changes_folder)
    return current_products(table.read())
