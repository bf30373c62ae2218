"""Laws that tie the jobs to each other, checked on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.plans import batch
from compare import spark_rows


def _rows(df):
    return spark_rows(df)[1]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_changelog_ends_in_the_counts(spark, tables):
    changelog = batch.product_view_count_changelog(spark, tables)
    last = changelog.groupBy("product_id").agg(F.max("view_count").alias("view_count"))
    counts = batch.product_view_counts(spark, tables)
    assert _rows(last) == _rows(counts)
    runs = changelog.groupBy("product_id").agg(F.count("*").alias("n"), F.max("view_count").alias("m"))
    assert runs.where(F.col("n") != F.col("m")).count() == 0


def test_status_changelog_ends_in_the_status(spark, tables):
    changes = batch.captcha_status_changelog(spark, tables)
    order = Window.partitionBy("browser_hash").orderBy(
        F.desc("ts"), F.desc("topic"), F.desc("partition"), F.desc("offset"))
    last = (changes.withColumn("r", F.row_number().over(order)).where("r = 1")
            .select("browser_hash", "view_count", "status"))
    status = batch.captcha_status(spark, tables).select("browser_hash", "view_count", "status")
    assert _rows(last) == _rows(status)


def test_snapshots_never_decrease(spark, tables):
    snaps = batch.product_count_snapshots(spark, tables)
    step = Window.partitionBy("product_id").orderBy("tick")
    drops = snaps.withColumn("prev", F.lag("view_count").over(step)) \
        .where(F.col("view_count") < F.col("prev"))
    assert drops.count() == 0


def test_alert_relations(spark, tables):
    alerts = batch.captcha_alerts(spark, tables)
    latest = batch.captcha_alerts_latest(spark, tables)
    assert set(_rows(latest)) <= set(_rows(alerts))
    feed = batch.captcha_threshold_feed(spark, tables)
    order = Window.partitionBy("browser_hash").orderBy("ts", "topic", "partition", "offset")
    first = (feed.withColumn("r", F.row_number().over(order)).where("r = 1")
             .select("browser_hash", "topic", "partition", "offset", "ts", "view_count"))
    assert _rows(first) == _rows(alerts)


def test_deduplicated_counts_never_exceed_raw_counts(spark, tables):
    deduped = batch.deduped_product_view_counts(spark, tables).withColumnRenamed("view_count", "d")
    raw = batch.product_view_counts(spark, tables).withColumnRenamed("view_count", "r")
    joined = deduped.join(raw, "product_id", "left")
    assert joined.where(F.col("r").isNull() | (F.col("d") > F.col("r"))).count() == 0


def test_every_record_is_decoded_or_rejected(spark, tables):
    keys = ["topic", "partition", "offset"]
    decoded = batch.decode_log_records(spark, tables).select(*keys)
    rejected = batch.rejected_log_records(spark, tables).select(*keys)
    positions = batch.log_positions(spark, tables).agg(F.sum("record_count")).first()[0]
    assert decoded.join(rejected, keys).count() == 0
    assert decoded.count() + rejected.count() == positions
