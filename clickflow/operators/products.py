"""Product view counts: all-time totals, their changelog, labels from the
catalogue, and cumulative snapshots at fixed event-time ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codec import bytes_to_long, long_to_bytes
from .folds import fold_in_order
from .running import Measure, running_aggregates

COUNTER_TOPIC = "counter_topic"
RECORD_ORDER = ["ts", "topic", "partition", "offset"]


def product_label(name: Column, count: Column) -> Column:
    """'Product:<name>=<count>', with the text null for a missing name."""
    return F.concat(F.lit("Product:"), F.coalesce(name, F.lit("null")), F.lit("="),
                    count.cast("string"))


def product_view_counts(views: DataFrame) -> DataFrame:
    """All-time views per product (views with a product id)."""
    return (views.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count("*").alias("view_count")))


def product_view_count_changelog(views: DataFrame) -> DataFrame:
    """Each product's running view count after every one of its views, in record order."""
    counted = running_aggregates(
        views.where(F.col("product_id").isNotNull())
             .select("product_id", "topic", "partition", "offset", "ts"),
        ["product_id"], RECORD_ORDER, [Measure("view_count", "sum", F.lit(1).cast("bigint"))])
    return counted.select("product_id", "topic", "partition", "offset", "ts", "view_count")


def _no_views(product: tuple) -> tuple:
    return 0, 0, 0, 0, None


def _next_view(product: tuple, view: dict, so_far: tuple) -> tuple:
    views, runs, longest, current, browser = so_far
    if views and view["browser_hash"] == browser:
        current += 1
    else:
        runs, current = runs + 1, 1
    return views + 1, runs, max(longest, current), current, view["browser_hash"]


def product_view_runs(views: DataFrame) -> DataFrame:
    """Per product, its views, its runs of consecutive views by one browser, and the longest run."""
    folded = fold_in_order(
        views.where(F.col("product_id").isNotNull())
             .select("product_id", "ts", "topic", "partition", "offset", "browser_hash"),
        ["product_id"], RECORD_ORDER, _no_views, _next_view,
        "view_count long, run_count long, longest_run long, current_run long, last_browser string")
    return folded.select("product_id", "view_count", "run_count", "longest_run")


def named_product_counts(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Counts labelled with the current catalogue name; every counted product stays.

    The catalogue side is one row per live product; adaptive execution turns
    the join into a broadcast when its measured size is small enough.
    """
    named = counts.join(catalogue.select("product_id", "product_name"), "product_id", "left")
    return named.select("product_id", "product_name", "view_count",
                        product_label(F.col("product_name"), F.col("view_count")).alias("label"))


def named_product_count_updates(views: DataFrame, catalogue_records: DataFrame) -> DataFrame:
    """After every view, its product's running count, labelled with the name valid at the view's time.

    Catalogue records and views of a product are merged into one sequence ordered
    by time (records before views at equal times). One pass over it counts the
    views and carries the latest record by (timestamp, partition, offset) forward.
    """
    record = F.struct("updated_at", F.col("partition").alias("p"),
                      F.col("offset").alias("o"), "product_name")
    catalogue_side = catalogue_records.select(
        "product_id", F.col("updated_at").alias("ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("topic"), "partition", "offset", record.alias("_record"))
    view_side = views.where(F.col("product_id").isNotNull()).select(
        "product_id", "ts", F.lit(1).alias("_kind"), "topic", "partition", "offset",
        F.lit(None).cast(catalogue_side.schema["_record"].dataType).alias("_record"))
    carried = running_aggregates(
        catalogue_side.unionByName(view_side), ["product_id"],
        ["ts", "_kind", "topic", "partition", "offset"],
        [Measure("view_count", "sum", F.col("_kind").cast("bigint")),
         Measure("_as_of", "max", F.col("_record"))])
    name = F.col("_as_of.product_name")
    return (carried.where(F.col("_kind") == 1)
            .select("product_id", "topic", "partition", "offset", "ts", "view_count",
                    name.alias("product_name"),
                    product_label(name, F.col("view_count")).alias("label")))


def snapshot_ticks(records: DataFrame, interval_seconds: int) -> tuple[int | None, int | None]:
    """First and last tick (epoch microseconds) over all records: multiples T of
    the interval with min(ts) < T <= max(ts). One aggregate returning two numbers."""
    step = interval_seconds * 1_000_000
    lo, hi = records.select(F.unix_micros(F.min("timestamp")),
                            F.unix_micros(F.max("timestamp"))).first()
    if lo is None:
        return None, None
    return (lo // step + 1) * step, (hi // step) * step


def view_buckets(views: DataFrame, interval_seconds: int) -> DataFrame:
    """Views per (product, first tick after the view), as epoch microseconds."""
    step = interval_seconds * 1_000_000
    return (views.where(F.col("product_id").isNotNull())
            .select("product_id",
                    ((F.floor(F.unix_micros("ts") / step) + 1) * step).cast("bigint").alias("bucket"))
            .groupBy("product_id", "bucket").agg(F.count("*").alias("n")))


def snapshots_between(buckets: DataFrame, first_tick: Column, last_tick: Column,
                      interval_seconds: int) -> DataFrame:
    """Cumulative counts per product at every tick in [first_tick, last_tick].

    ``buckets`` holds (product_id, bucket, n): n views that count from tick
    ``bucket`` on. A running sum over each product's buckets gives its count
    from each bucket on, and the ticks up to the next bucket (or the last
    tick) are generated from that bucket's row, so the work is spread over
    products and buckets rather than over ticks alone.
    """
    step = interval_seconds * 1_000_000
    per_product = Window.partitionBy("product_id").orderBy("bucket")
    spans = buckets.select(
        "product_id", "bucket",
        F.sum("n").over(per_product.rowsBetween(Window.unboundedPreceding, 0)).alias("view_count"),
        F.lead("bucket").over(per_product).alias("next_bucket"))
    upto = F.least(F.coalesce(F.col("next_bucket") - step, last_tick), last_tick)
    start = F.greatest(F.col("bucket"), first_tick)
    ticks = spans.where(start <= upto).select(
        F.explode(F.sequence(start, upto, F.lit(step).cast("bigint"))).alias("tick_us"),
        "product_id", F.col("view_count").cast("bigint").alias("view_count"))
    return ticks.select(F.timestamp_micros("tick_us").alias("tick"), "product_id", "view_count")


def product_count_snapshots(records: DataFrame, views: DataFrame,
                            interval_seconds: int = 5) -> DataFrame:
    """At every tick, the cumulative view count of every product viewed before it.

    Every record, of any kind, extends the range of ticks.
    """
    first_tick, last_tick = snapshot_ticks(records, interval_seconds)
    return snapshots_between(view_buckets(views, interval_seconds),
                             F.lit(first_tick).cast("bigint"), F.lit(last_tick).cast("bigint"),
                             interval_seconds)


def counter_topic_records(snapshots: DataFrame, topic: str = COUNTER_TOPIC) -> DataFrame:
    """Snapshots as counter-topic records: 8-byte id key, 8-byte count value, tick time."""
    return snapshots.select(long_to_bytes(F.col("product_id")).alias("key"),
                            long_to_bytes(F.col("view_count")).alias("value"),
                            F.lit(topic).alias("topic"),
                            F.col("tick").alias("timestamp"))


def counts_from_counter_topic(counter_records: DataFrame) -> DataFrame:
    """Counter-topic records decoded back to (tick, product_id, view_count)."""
    return counter_records.select(F.col("timestamp").alias("tick"),
                                  bytes_to_long(F.col("key")).alias("product_id"),
                                  bytes_to_long(F.col("value")).alias("view_count"))
