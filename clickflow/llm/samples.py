"""Bounded samples of labelled rows, for fitting small models."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .filters import row_key


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept out of fitting: a quarter of all rows, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, n: int, *key: str) -> DataFrame:
    """At most n rows, the ones whose key columns hash lowest, so that any partitioning gives the same sample."""
    hashed = rows.withColumn("_hash", row_key(*key))
    last = hashed.select("_hash").orderBy("_hash").limit(n).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last)).orderBy("_hash").limit(n).drop("_hash")


def sample_of_each(rows: DataFrame, label: str, n: int, key: str) -> DataFrame:
    """At most n rows of each label with different keys, the ones whose keys hash lowest.

    Only labels and hashes are sorted, and each task passes on no more than n of a label.
    """
    hashed = rows.withColumn("_hash", row_key(key))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_hash"))
    last = hashed.select(label, "_hash").distinct().withColumn("_place", place).where(F.col("_place") <= n).groupBy(label).agg(F.max("_hash").alias("_last"))
    # One row per label; without the hint, all texts of a label would move to one task.
    chosen = hashed.join(F.broadcast(last), label).where("_hash <= _last").dropDuplicates([label, "_hash"])
    return chosen.orderBy("_hash", label).drop("_hash", "_last")


def texts_and_labels(sample: DataFrame, text_column: str, label_column: str) -> tuple[pa.Array, list]:
    """A bounded sample's columns, on the driver."""
    table = sample.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).toArrow().combine_chunks()
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return text, table["label"].to_pylist()
