"""Sinks for topic-shaped results.

Topic sinks write keyed records (key and value bytes) to a topic folder, from
where a later job reads them back; the console sink prints each micro-batch's
updates, for watching a job by eye.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(records: DataFrame, folder: str, mode: str = "append") -> None:
    """Write keyed records (at least ``key`` and ``value``) to a topic folder."""
    missing = {"key", "value"} - set(records.columns)
    if missing:
        raise ValueError(f"topic records need columns {sorted(missing)}")
    records.write.mode(mode).parquet(folder)


def print_updates(updates: DataFrame, checkpoint: str, output_mode: str = "update",
                  rows: int = 20):
    """Print each micro-batch's changed rows of a streaming result to the console
    and run to the end of the available input."""
    query = (updates.writeStream.format("console").outputMode(output_mode)
             .option("numRows", str(rows)).option("truncate", "false")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
