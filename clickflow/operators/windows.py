"""Event-time windows over views: hopping browser activity, de-duplication in
tumbling buckets, and de-duplicated product counts in coarser windows.

Windows are aligned to the Unix epoch and half-open, [start, end).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds(n: int) -> str:
    return f"{n} seconds"


def floor_time(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / step) * step).cast("bigint"))


def browser_activity(views: DataFrame, size_seconds: int = 5, slide_seconds: int = 2) -> DataFrame:
    """Views per browser in hopping windows (a view falls in every window holding it)."""
    win = F.window("ts", _seconds(size_seconds), _seconds(slide_seconds))
    counts = (views.where(F.col("browser_hash").isNotNull())
              .groupBy("browser_hash", win.alias("w")).agg(F.count("*").alias("view_count")))
    return counts.select("browser_hash", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "view_count")


def browser_activity_updates(views: DataFrame, size_seconds: int = 5,
                             slide_seconds: int = 2) -> DataFrame:
    """One row per view and window holding it, with the browser's running count
    in that window in record order. A group is one browser's views in one
    window, so its size is bounded by the window length."""
    win = F.window("ts", _seconds(size_seconds), _seconds(slide_seconds))
    placed = (views.where(F.col("browser_hash").isNotNull())
              .select("browser_hash", win.alias("w"), "topic", "partition", "offset", "ts"))
    in_window = (Window.partitionBy("browser_hash", "w")
                 .orderBy("ts", "topic", "partition", "offset"))
    return placed.select(
        "browser_hash", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "topic", "partition", "offset", "ts",
        F.row_number().over(in_window).cast("bigint").alias("view_count"))


def deduped_views(views: DataFrame, bucket_seconds: int = 5) -> DataFrame:
    """First view (record order) per (product, browser, tumbling bucket).

    Null product ids and null browsers are groups of their own. ``min`` over
    (ts, topic, partition, offset) is a partial aggregate, so repeats collapse
    before the shuffle even for the hottest browser.
    """
    bucketed = views.withColumn("bucket_start", floor_time(F.col("ts"), bucket_seconds))
    first = bucketed.groupBy("product_id", "browser_hash", "bucket_start").agg(
        F.min(F.struct("ts", "topic", "partition", "offset")).alias("f"))
    return first.select(F.col("f.topic").alias("topic"), F.col("f.partition").alias("partition"),
                        F.col("f.offset").alias("offset"), F.col("f.ts").alias("ts"),
                        "product_id", "browser_hash", "bucket_start")


def unique_product_views(deduped: DataFrame, window_seconds: int = 15) -> DataFrame:
    """Kept views per product and tumbling window (the window holding the bucket start)."""
    start = floor_time(F.col("bucket_start"), window_seconds)
    counts = deduped.groupBy("product_id", start.alias("window_start")).agg(
        F.count("*").alias("view_count"))
    return counts.select("product_id", "window_start",
                         (F.col("window_start") + F.make_interval(
                             secs=F.lit(window_seconds))).alias("window_end"),
                         "view_count")


def named_unique_product_views(unique: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Windowed de-duplicated counts with the current catalogue name (left join)."""
    return unique.join(catalogue.select("product_id", "product_name"), "product_id", "left") \
        .select("product_id", "window_start", "window_end", "view_count", "product_name")


def deduped_product_view_counts(deduped: DataFrame) -> DataFrame:
    """All-time de-duplicated views per product."""
    return (deduped.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count("*").alias("view_count")))


def browser_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each browser's visits: runs of views with less than ``gap_minutes`` between them.

    Views are first summed up by second, so that a very active browser brings few rows
    to the step that needs its times in order.
    """
    seconds = (views.where(F.col("browser_hash").isNotNull())
               .groupBy("browser_hash", F.date_trunc("second", "ts").alias("_second"))
               .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                    F.count("*").alias("n"), F.collect_set("product_id").alias("products")))
    in_order = Window.partitionBy("browser_hash").orderBy("_second")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(gap < gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = (seconds.withColumn("_opens", opens)
                .withColumn("_session", F.sum("_opens").over(in_order)))
    session = ["browser_hash", "_session"]
    spans = numbered.groupBy(*session).agg(F.min("first").alias("session_start"),
                                           F.max("last").alias("session_end"),
                                           F.sum("n").alias("view_count"))
    products = (numbered.select(*session, F.explode("products").alias("product_id")).distinct()
                .groupBy(*session).agg(F.count("*").alias("product_count")))
    return (spans.join(products, session, "left")
            .select("browser_hash", "session_start", "session_end", "view_count",
                    F.coalesce("product_count", F.lit(0).cast("bigint")).alias("product_count")))
