"""Per-browser view sequences: the products a browser viewed, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import DEFAULT_SLICE_SECONDS, time_slice


def browser_product_sequence(views: DataFrame,
                             slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per browser: its viewed product ids in record order (nulls and
    repeats kept), the count, and the first and last view times.

    The ordering work is split by event-time slice: each (browser, slice)
    sorts only its own views, and the final step concatenates the sorted
    slice lists in slice order. Only the output row itself holds a browser's
    whole list.
    """
    v = views.where(F.col("browser_hash").isNotNull())
    per_slice = (v.withColumn("_slice", time_slice(F.col("ts"), slice_seconds))
                 .groupBy("browser_hash", "_slice")
                 .agg(F.sort_array(F.collect_list(
                     F.struct("ts", "topic", "partition", "offset", "product_id"))).alias("vs"),
                      F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    per_browser = per_slice.groupBy("browser_hash").agg(
        F.sort_array(F.collect_list(F.struct("_slice", "vs"))).alias("slices"),
        F.sum("n").alias("view_count"), F.min("lo").alias("first_view_ts"),
        F.max("hi").alias("last_view_ts"))
    ids = F.flatten(F.transform("slices", lambda s: F.transform(s["vs"], lambda x: x["product_id"])))
    return per_browser.select("browser_hash", ids.alias("product_ids"), "view_count",
                              "first_view_ts", "last_view_ts")
