"""What browsers do across products: the way from a view to a checkout, and
the products that the same browsers view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .captcha import THRESHOLD
from .running import Measure, running_aggregates

RECORD_ORDER = ["ts", "topic", "partition", "offset"]
#: Browsers that viewed more products than this are compared by groups of products, not by pairs.
WIDE_BROWSER = 1000


def product_funnel(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per viewed product: browsers that viewed it, then put it in the cart, then went to checkout.

    ``events`` are shopping events. One pass from each browser's last event to its
    first marks the events that a checkout follows. A browser put a product in the
    cart after viewing it if its last such cart event is later than its first view,
    and then went to checkout if that also holds for its last cart event followed
    by a checkout. So least and greatest positions are enough, and no task needs
    all events of a busy browser.
    """
    marked = running_aggregates(
        events, ["browser_hash"], [F.desc(c) for c in RECORD_ORDER],
        [Measure("_checkout_follows", "max", F.col("is_checkout"))], include_current=False)
    position = F.struct(*RECORD_ORDER)
    steps = marked.where(F.col("product_id").isNotNull()).groupBy("product_id", "browser_hash").agg(
        F.min(F.when(F.col("is_view"), position)).alias("viewed"),
        F.max(F.when(F.col("is_cart"), position)).alias("carted"),
        F.max(F.when(F.col("is_cart") & F.col("_checkout_follows"), position)).alias("bought"))
    counts = steps.where(F.col("viewed").isNotNull()).groupBy("product_id").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("carted") > F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") > F.col("viewed")).alias("checked_out"))
    return counts.join(catalogue.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "viewers", "carted", "checked_out")


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to a new folder and read back, so that Spark knows their size.

    For a checkpoint it keeps the estimate made before, which can take millions of
    rows for a few and have joins send them whole through the driver.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _shared_by_pairs(visits: DataFrame) -> DataFrame:
    """Pairs of products (a, b), both ways round, with the number of browsers that viewed both."""
    other = visits.select("browser_hash", F.col("product_id").alias("b"))
    pairs = (visits.withColumnRenamed("product_id", "a").join(other, "browser_hash")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared")))
    return pairs.select(F.inline(F.array(F.struct("a", "b", "shared"),
                                         F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))))


def _groups_of_products(visits: DataFrame) -> DataFrame:
    """Products (product_id, group): those viewed by exactly the same browsers share a group."""
    viewers = visits.groupBy("product_id").agg(F.array_sort(F.collect_set("browser_hash")).alias("viewers"))
    return viewers.select("product_id", F.sha2(F.to_json("viewers"), 256).alias("group"))


def also_viewed_products(events: DataFrame, catalogue: DataFrame, top: int = 10,
                         threshold: int = THRESHOLD, wide: int = WIDE_BROWSER) -> DataFrame:
    """Per product, the ``top`` other products that most of the same browsers viewed.

    ``events`` are views and verifications. Browsers with ``threshold`` views or more
    and no verification are left out, as are products missing from the catalogue.

    A browser with few products adds one to each pair of them. For one with more
    than ``wide`` products these pairs would be too many. Such browsers are few, so
    products fall into few groups that the same wide browsers viewed, and two
    products share as many wide browsers as their groups do. Among products that no
    other browser links to a product, only the first ``top`` can be listed, so each
    group keeps its best ``top + 1`` candidates (one may be the product itself).
    """
    viewed = _saved(events.groupBy("browser_hash", "product_id").agg(
        F.count_if("is_view").alias("views"), F.bool_or("is_verification").alias("verified")), "viewed-products")
    browsers = viewed.groupBy("browser_hash").agg(
        F.sum("views").alias("views"), F.bool_or("verified").alias("verified"),
        (F.count("product_id") > wide).alias("is_wide")).where(F.col("verified") | (F.col("views") < threshold))
    live = catalogue.select("product_id", "product_name")
    visits = _saved(viewed.where("views > 0").select("browser_hash", "product_id")
                    .join(live.select("product_id"), "product_id", "left_semi")
                    .join(browsers.select("browser_hash", "is_wide"), "browser_hash"), "visits")
    pairs = _shared_by_pairs(visits.where("not is_wide").drop("is_wide"))

    wide_visits = visits.where("is_wide").drop("is_wide")
    groups = _saved(_groups_of_products(wide_visits), "product-groups")
    first = Window.partitionBy("group").orderBy("product_id")
    members = groups.withColumn("n", F.row_number().over(first)).where(F.col("n") <= top + 1).drop("n")
    one_each = groups.groupBy("group").agg(F.min("product_id").alias("product_id"))
    seen_by = one_each.join(wide_visits, "product_id").select("browser_hash", "group")
    overlaps = _saved(seen_by.withColumnRenamed("group", "group_a")
                      .join(seen_by.withColumnRenamed("group", "group_b"), "browser_hash")
                      .groupBy("group_a", "group_b").agg(F.count("*").alias("wide_shared")), "group-overlaps")
    best = Window.partitionBy("group_a").orderBy(F.desc("wide_shared"), "b")
    candidates = (overlaps.join(members.select(F.col("group").alias("group_b"), F.col("product_id").alias("b")), "group_b")
                  .withColumn("n", F.row_number().over(best)).where(F.col("n") <= top + 1))
    of_a = groups.select(F.col("product_id").alias("a"), F.col("group").alias("group_a"))
    of_b = groups.select(F.col("product_id").alias("b"), F.col("group").alias("group_b"))
    linked_by_wide = (of_a.join(candidates, "group_a").where("a <> b")
                      .select("a", "b", F.col("wide_shared").alias("shared")))
    linked = (pairs.join(of_a, "a", "left").join(of_b, "b", "left")
              .join(overlaps, ["group_a", "group_b"], "left")
              .select("a", "b", (F.col("shared") + F.coalesce("wide_shared", F.lit(0))).alias("shared")))
    # A pair found both ways has its full count in ``linked``, which is the greater one.
    shared = linked.unionByName(linked_by_wide).groupBy("a", "b").agg(F.max("shared").alias("shared_browsers"))
    ranked = shared.withColumn("rank", F.row_number().over(
        Window.partitionBy("a").orderBy(F.desc("shared_browsers"), "b"))).where(F.col("rank") <= top)
    return ranked.join(live.withColumnRenamed("product_id", "b"), "b").select(
        F.col("a").alias("product_id"), "rank", F.col("b").alias("other_product_id"),
        F.col("product_name").alias("other_product_name"), "shared_browsers")
