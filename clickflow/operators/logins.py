"""Where failed logins come from, over the live log and the exported batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import Measure, running_aggregates

BURST_SECONDS = 300


def login_failure_sources(logged: DataFrame, exported: DataFrame,
                          burst_seconds: int = BURST_SECONDS) -> DataFrame:
    """Per address: its failed logins, their first and last time, and the most within ``burst_seconds``.

    ``logged`` has (remote_ip, ts), ``exported`` has (remote_ip, event_time). Each
    failure adds one at its time and takes it back ``burst_seconds`` later, so the
    greatest running sum is the worst burst. Failures are first counted per address
    and time, and the running sum splits busy addresses over many tasks. Failures
    without a time only count in the totals.
    """
    failures = (logged.select("remote_ip", "ts", F.lit(0).alias("exported"))
                .unionByName(exported.select("remote_ip", F.col("event_time").alias("ts"),
                                             F.lit(1).alias("exported")))
                .where(F.col("remote_ip").isNotNull()))
    counted = failures.groupBy("remote_ip", "ts").agg(
        F.count("*").alias("failures"), F.sum("exported").alias("exported"))
    timed = F.col("ts").isNotNull()
    nothing = F.lit(0).cast("bigint")
    begins = F.struct(F.col("ts").alias("at"), F.when(timed, F.col("failures")).otherwise(nothing).alias("change"),
                      "failures", "exported")
    ends = F.struct((F.col("ts") + F.make_dt_interval(secs=F.lit(burst_seconds))).alias("at"),
                    (-F.col("failures")).alias("change"), nothing.alias("failures"), nothing.alias("exported"))
    changes = counted.select("remote_ip", F.inline(F.when(timed, F.array(begins, ends)).otherwise(F.array(begins))))
    # A failure that leaves the span as another enters it never counts together with it.
    at_once = changes.groupBy("remote_ip", "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "failures", "exported")])
    running = running_aggregates(at_once, ["remote_ip"], ["at"], [Measure("_within", "sum", F.col("change"))])
    failed_at = F.when(F.col("failures") > 0, F.col("at"))
    return running.groupBy("remote_ip").agg(
        F.sum("failures").alias("failures"), F.sum("exported").alias("batch_failures"),
        F.min(failed_at).alias("first_ts"), F.max(failed_at).alias("last_ts"),
        F.max("_within").alias("peak_failures"))
