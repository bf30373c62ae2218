"""Catalogue merges: hourly batches, deletions, re-added products and idempotent re-runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickflow.operators import catalogue
from clickflow.sources.buckets import BucketedTable
from clickflow.sources.topics import ENVELOPE_SCHEMA
from compare import spark_rows

BASE = dt.datetime(2026, 3, 1, 6)


def _record(pid, name, minutes, partition=0, offset=0, key_bytes=8):
    key = None if pid is None else pid.to_bytes(8, "big", signed=True)[-key_bytes:]
    value = None if name is None else name.encode()
    return (key, value, "products", partition, offset, BASE + dt.timedelta(minutes=minutes), 0)


# Made-up catalogue history: renames, a deletion, a re-add and odd keys.
HISTORY = [
    _record(1, "kettle", 0, 1, 0), _record(2, "lamp", 1, 2, 0), _record(3, " mug ", 2, 0, 0),
    _record(1, "steel kettle", 70, 1, 1), _record(2, None, 75, 2, 1), _record(3, "", 80, 0, 1),
    _record(2, "new lamp", 130, 2, 2), _record(-5, "negative id", 131, 1, 2),
    _record(4, "short key", 132, 0, 2, key_bytes=4), _record(None, "no key", 133, 0, 3),
    _record(1, "steel kettle", 70, 1, 1),
]


def test_hourly_merges_equal_the_latest_catalogue(spark, scratch):
    records = spark.createDataFrame(HISTORY, ENVELOPE_SCHEMA)
    merged = catalogue.catalogue_upsert(spark, records, os.path.join(scratch, "table"))
    latest = catalogue.catalogue_latest(records)
    assert spark_rows(merged)[1] == spark_rows(latest)[1]
    assert sorted((r.product_id, r.product_name) for r in latest.collect()) == [
        (-5, "negative id"), (1, "steel kettle"), (2, "new lamp"), (3, "")]


def test_merging_a_batch_twice_changes_nothing(spark):
    records = spark.createDataFrame(HISTORY, ENVELOPE_SCHEMA)
    empty = spark.createDataFrame([], catalogue.TABLE_SCHEMA)
    once = catalogue.merge_catalogue_batch(empty, records)
    twice = catalogue.merge_catalogue_batch(once, records)
    assert spark_rows(once)[1] == spark_rows(twice)[1]


def test_published_catalogue_reads_back(spark):
    records = spark.createDataFrame(HISTORY, ENVELOPE_SCHEMA)
    latest = catalogue.catalogue_latest(records)
    rows = catalogue.publish_catalogue(latest).collect()
    back = spark.createDataFrame(
        [(r.key, r.value, r.topic, 0, i, BASE, 0) for i, r in enumerate(rows)], ENVELOPE_SCHEMA)
    assert sorted((r.product_id, r.product_name) for r in catalogue.catalogue_latest(back).collect()) \
        == sorted((r.product_id, r.product_name) for r in latest.collect())


def test_merging_an_older_batch_again_changes_nothing(spark):
    records = spark.createDataFrame(HISTORY, ENVELOPE_SCHEMA)
    table = catalogue.merge_catalogue_batch(spark.createDataFrame([], catalogue.TABLE_SCHEMA), records)
    first = records.orderBy("timestamp").limit(2)
    assert spark_rows(catalogue.merge_catalogue_batch(table, first))[1] == spark_rows(table)[1]


def test_an_existing_table_is_carried_on(spark, scratch):
    folder = os.path.join(scratch, "table")
    records = spark.createDataFrame(HISTORY, ENVELOPE_SCHEMA)
    early = records.where(F.col("timestamp") < BASE + dt.timedelta(hours=2))
    catalogue.catalogue_upsert(spark, early, folder, buckets=4)
    for later in (records, early):  # the second run brings nothing but older records
        merged = catalogue.catalogue_upsert(spark, later, folder, buckets=7)
        assert spark_rows(merged)[1] == spark_rows(catalogue.catalogue_latest(records))[1]
    assert BucketedTable(spark, folder, catalogue.TABLE_SCHEMA, "product_id").buckets == 4
    assert not [name for name in os.listdir(folder) if not name.startswith("version=")]


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, scratch):
    table = BucketedTable(spark, scratch, "id bigint, name string", "id", buckets=8)
    rows = spark.range(100).select("id", F.lit("old").alias("name"))
    table.replace(rows)
    bucket = rows.where("id = 42").select(table.bucket()).first()[0]
    changed = table.read([bucket]).withColumn("name", F.when(F.col("id") == 42, "new").otherwise(F.col("name")))
    table.replace(changed)
    assert [n for n in os.listdir(os.path.join(scratch, "version=1")) if n.startswith("bucket=")] \
        == [f"bucket={bucket}"]
    again = BucketedTable(spark, scratch, "id bigint, name string", "id")
    assert {r.id for r in again.read().where("name = 'new'").collect()} == {42}
    assert again.read().count() == 100


def test_a_write_that_was_cut_off_changes_nothing(spark, scratch):
    table = BucketedTable(spark, scratch, "id bigint, name string", "id", buckets=2)
    for name in ("whole", "cut off"):
        table.replace(spark.range(10).select("id", F.lit(name).alias("name")))
    os.remove(os.path.join(scratch, "version=1", "_SUCCESS"))
    table = BucketedTable(spark, scratch, "id bigint, name string", "id")
    assert {r.name for r in table.read().collect()} == {"whole"}
    table.replace(spark.range(10).select("id", F.lit("next").alias("name")))
    assert {r.name for r in table.read().collect()} == {"next"}


def test_an_empty_topic_makes_an_empty_table(spark, scratch):
    records = spark.createDataFrame([], ENVELOPE_SCHEMA)
    assert catalogue.catalogue_upsert(spark, records, os.path.join(scratch, "table")).count() == 0
