"""Tables in hash buckets, of which a merge rewrites only those that it changes.

Each write adds a folder ``version=<n>`` with one folder per changed bucket, and Spark marks it
as complete at the end. A bucket's current rows are those of its latest complete version, so a
write that was cut off changes nothing, and readers of earlier versions are not disturbed.
Versions of which every bucket has a later one can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, BUCKET = "version", "bucket"


def _storage(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder on any storage; none if it doesn't exist."""
    storage, path = _storage(spark, folder)
    return [s.getPath().getName() for s in storage.listStatus(path)] if storage.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself."""
    storage, path = _storage(spark, folder)
    storage.delete(path, True)


class BucketedTable:
    """A table of ``schema``, cut into buckets by the hash of ``key``.

    ``buckets`` holds for a new table; an existing one keeps the number it was made with.
    Choose it so that one task can merge a bucket. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int = 32):
        self.spark, self.folder, self.schema, self.key = spark, folder, schema, key
        self._current: dict[str, int] = {}
        versions = sorted(int(name.partition("=")[2]) for name in _names(spark, folder)
                          if name.startswith(f"{VERSION}="))
        self._next = versions[-1] + 1 if versions else 0
        for version in versions:
            names = _names(spark, self._path(version))
            if "_SUCCESS" in names:
                self._add(names, version)
        made_with = next(iter(self._current), None)
        self.buckets = buckets if made_with is None else int(made_with.rpartition("-")[2])

    def _path(self, version: int) -> str:
        return f"{self.folder}/{VERSION}={version}"

    def _add(self, names: list[str], version: int) -> None:
        self._current.update((name.partition("=")[2], version) for name in names
                             if name.startswith(f"{BUCKET}="))

    def bucket(self) -> Column:
        """The bucket of a row, named with the number of buckets: ``5-of-32``."""
        return F.concat(F.pmod(F.hash(self.key), F.lit(self.buckets)), F.lit(f"-of-{self.buckets}"))

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        wanted = self._current if buckets is None else self._current.keys() & set(buckets)
        paths = [f"{self._path(self._current[b])}/{BUCKET}={b}" for b in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Replace each bucket that ``rows`` has rows of; they must be all its rows."""
        path = self._path(self._next)
        (rows.withColumn(BUCKET, self.bucket()).repartition(BUCKET)
         .write.partitionBy(BUCKET).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(path))
        self._add(_names(self.spark, path), self._next)
        self._next += 1
