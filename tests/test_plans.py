"""Plan checks: batch jobs stay inside the JVM and read only the columns they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "decode_log_records", "product_view_counts", "browser_activity", "captcha_alerts",
    "captcha_status_changelog", "named_product_count_updates", "deduped_views",
    "product_count_snapshots", "late_log_records", "browser_product_sequence",
])
def test_no_python_evaluation(spark, small_tables, name):
    plan = _plan(getattr(batch, name)(spark, small_tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(batch.log_positions(spark, small_tables))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "value" not in schema and "key" not in schema


def test_resume_pushes_no_full_shuffle_of_records(spark, small_tables):
    plan = _plan(batch.resume_from_commits(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["decode_log_records", "product_view_counts", "browser_activity",
                                  "product_count_snapshots", "consumer_lag", "log_audit"])
def test_results_support_set_operations(spark, small_tables, name):
    result = getattr(batch, name)(spark, small_tables)
    copy = spark.createDataFrame(result.toPandas(), result.schema)
    assert result.exceptAll(copy).count() == 0


def test_related_products_never_broadcast_what_browsers_viewed(spark, scratch):
    """Far more rows than the limit for broadcasts must not be taken for a few."""
    view = F.format_string('{"logger_name": "ViewProductEvent", "browserHash": "%s", "productId": %d}',
                           F.md5((F.col("id") % 30000).cast("string")), F.col("id") % 70 + 1)
    spark.range(60000).select(
        F.lit(None).cast("binary").alias("key"), F.encode(view, "UTF-8").alias("value"), F.lit("logs").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"),
        F.lit(0).alias("timestampType")).write.parquet(f"{scratch}/log_records.parquet")
    spark.range(1, 71).select(
        F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("key"), F.encode(F.lit("mug"), "UTF-8").alias("value"),
        F.lit("products").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType")
    ).write.parquet(f"{scratch}/product_records.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        related = batch.also_viewed_products(spark, scratch)
        plan = _plan(related)
        # Browsers view products 40 apart, counted round from 70 to 1, so each has two neighbours.
        assert related.count() == 140
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin [browser_hash" in plan and "BroadcastHashJoin [browser_hash" not in plan
