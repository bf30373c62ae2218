"""Exact search for the vectors with the highest inner products, by distances to pivots.

One more component gives all vectors the same length, and queries 0 there: then the highest inner product
is the shortest distance. Each vector is keyed by its nearest pivot and its distance to it. Sorted by
this key, the index is cut into annuli: vectors of one pivot within a range of distances.

A query first searches the annulus that it lies in itself. Its k-th best distance there bounds the rest: by
the triangle inequality, an annulus can only hold a better vector if its range of distances comes within
that bound of the query's own distance to the pivot. Only these annuli are searched too. As equal
distances aren't ruled out, ties are found as well.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .vectors import distances, matrix, pivots

#: Vectors of an annulus, at most, and pivots.
ANNULUS, PIVOTS = 1024, 64
#: Annuli, at most: with more vectors, annuli grow.
ANNULI = 50_000
#: Queries searched together.
QUERIES = 256


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(ids) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query row, the k other rows with the highest inner products.

    Components must be whole numbers small enough for exact sums in double precision; vectors must have one
    length and no null or non-finite component. Returns query_id, rank (int, from 1), vec_id and score
    (long); ties go to the smaller id. Queries with fewer others get them all.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).checkpoint()
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = rows.agg(F.count("*"), F.max(norm)).first()
    longest = longest or 0.0
    centres = pivots(rows, PIVOTS, "id", "vector")
    lifted = np.sqrt(np.maximum(longest - (centres**2).sum(axis=1), 0)) if len(centres) else np.zeros(0)
    centres = np.column_stack([centres, lifted]) if len(centres) else centres
    annulus = max(ANNULUS, count // ANNULI)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            if len(x):
                far = distances(np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))]), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))], [*batch.schema.names, "pivot", "distance"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Annuli of a sorted partition, each as one row."""
        for batch in batches:
            pivot, far = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            edges = np.union1d(np.flatnonzero(np.diff(pivot, prepend=-1)), np.arange(0, len(pivot), annulus))
            for low, high in zip(edges, [*edges[1:], len(pivot)], strict=True):
                part = batch.slice(low, high - low)
                data = matrix(part.column("vector"))
                yield pa.RecordBatch.from_pylist([{"pivot": int(pivot[low]), "low": far[low], "high": far[high - 1], "ids": part.column("id").to_numpy().tobytes(), "queries": part.column("query").to_numpy(zero_copy_only=False).tobytes(), "data": data.tobytes()}], pa.schema([("pivot", pa.int64()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()), ("queries", pa.binary()), ("data", pa.binary())]))

    placed = rows.mapInArrow(nearest, "id long, vector array<double>, query boolean, pivot long, distance double")
    sorted_rows = placed.repartitionByRange(max(1, -(-count // (4 * annulus))), "pivot", "distance", "id").sortWithinPartitions("pivot", "distance")
    index = sorted_rows.mapInArrow(cut, "pivot long, low double, high double, ids binary, queries binary, data binary").withColumn("annulus", F.monotonically_increasing_id()).checkpoint()
    ranges = index.select("annulus", "pivot", "low", "high").toArrow().to_pandas()  # of at most about ANNULI rows

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], np.int64)
        return ids, np.frombuffer(row["queries"], bool), np.frombuffer(row["data"]).reshape(len(ids), -1)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each query's own annulus for a bound, and name all annuli within it."""
        pivot, low, high, names = (ranges[c].to_numpy() for c in ("pivot", "low", "high", "annulus"))
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries, data = unpack(row)
                own = np.flatnonzero(queries)
                for begin in range(0, len(own), QUERIES):
                    some = own[begin : begin + QUERIES]
                    scores = data[some] @ data.T
                    scores[np.arange(len(some)), some] = -np.inf
                    floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
                    square = (data[some] ** 2).sum(axis=1)
                    bound = np.sqrt(np.maximum(square + longest - 2 * floor, 0)) * (1 + 1e-9) + 1e-6
                    far = distances(np.column_stack([data[some], np.zeros(len(some))]), centres)[:, pivot]
                    query, to = np.nonzero((far - high <= bound[:, None]) & (low - far <= bound[:, None]))
                    lists = pa.array([data[some[i]].tobytes() for i in range(len(some))], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(names[to]), pa.array(ids[some][query]), lists.take(pa.array(query))], ["annulus", "query_id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, _, data = unpack(row)
                asked = [x["query_id"] for x in row["asked"]]
                scores = np.stack([np.frombuffer(x["vector"]) for x in row["asked"]]) @ data.T
                out = []
                for query, line in zip(asked, scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    best = others[_best(ids[others], line[others], k)]
                    out += [(query, int(ids[i]), int(line[i])) for i in best]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    asked = index.select("ids", "queries", "data").mapInArrow(visits, "annulus long, query_id long, vector binary")
    asked = asked.groupBy("annulus", F.expr(f"pmod(xxhash64(query_id), {max(1, count // (50 * QUERIES))})").alias("group")).agg(F.collect_list(F.struct("query_id", "vector")).alias("asked"))
    found = asked.join(index.select("annulus", "ids", "queries", "data"), "annulus").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
