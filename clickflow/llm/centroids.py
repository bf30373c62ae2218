"""Exact k-means clustering of integer vectors, with the search for the nearest centroid cut short by bounds.

Every vector remembers its centroid, the second-nearest one, an upper bound of its distance to the first
and a lower bound of its distance to all others. In each round:

1. Vectors whose bounds still prove that their centroid is the nearest are left alone.
2. For the others, both remembered centroids are compared, and the search starts from the closer one.
3. That centroid's neighbours are visited in order of their distance from it. A centroid that could
   be nearer than the second-best so far lies in a ball around the start, whose radius is the
   vector's distance to the start and to the second-best; the ball shrinks whenever a better
   centroid is found, and the search ends with the first neighbour outside.

Bounds are rounded to the safe side, and every centroid that they let through is compared by exact
integer distances, so the result is that of comparing all of them. Tasks work on whole batches of vectors.
What comes to the driver are sums over the members of each centroid, summed up on the executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

#: Greatest absolute value of a component: squared distances of 64 components then fit 64 bits.
LARGEST = 1 << 27
#: Bounds are widened by this share, far more than floating-point numbers err.
SLACK = 1e-12


def _rows(column: pa.Array, width: int) -> np.ndarray:
    if (column.value_lengths().fill_null(-1).to_numpy() != width).any():
        raise ValueError(f"a vector does not have {width} components")
    return column.flatten().to_numpy().reshape(-1, width)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def _search(x: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each vector and their squared distances; ties go to smaller numbers."""
    apart = np.sqrt(_squares(centroids[:, None], centroids[None, :]).astype(float))
    np.fill_diagonal(apart, -1)  # a centroid is the first of its own neighbours
    neighbours = np.argsort(apart, axis=1, kind="stable")
    near, far = _squares(x, centroids[first]), _squares(x, centroids[second])
    swap = (far < near) | ((far == near) & (second < first))
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    near, far = np.where(swap, far, near), np.where(swap, near, far)
    start, known, reach = first.copy(), second.copy(), np.sqrt(near.astype(float))
    open_ = np.arange(len(x))
    for step in range(1, len(centroids)):
        j = neighbours[start[open_], step]
        inside = apart[start[open_], j] <= (reach[open_] + np.sqrt(far[open_].astype(float))) * (1 + SLACK)
        open_, j = open_[inside], j[inside]
        if not len(open_):
            break
        new = j != known[open_]
        at, j = open_[new], j[new]
        d = _squares(x[at], centroids[j])
        nearer = (d < near[at]) | ((d == near[at]) & (j < first[at]))
        better = ~nearer & (d < far[at])
        some = at[nearer]
        second[some], far[some] = first[some], near[some]
        first[some], near[some] = j[nearer], d[nearer]
        some = at[better]
        second[some], far[some] = j[better], d[better]
    return first, second, near, far


def _assign(x: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
    """Bring the remembered centroids and bounds up to date, in place."""
    if len(centroids) == 1:
        return
    apart = np.sqrt(_squares(centroids[:, None], centroids[None, :]).astype(float))
    np.fill_diagonal(apart, np.inf)
    safe = np.maximum(lower, apart.min(axis=1)[first] / 2 * (1 - SLACK))
    todo = np.flatnonzero(upper >= safe)
    upper[todo] = np.sqrt(_squares(x[todo], centroids[first[todo]]).astype(float)) * (1 + SLACK)
    todo = todo[upper[todo] >= safe[todo]]
    if len(todo):
        first[todo], second[todo], near, far = _search(x[todo], centroids, first[todo], second[todo])
        upper[todo], lower[todo] = np.sqrt(near.astype(float)) * (1 + SLACK), np.sqrt(far.astype(float)) * (1 - SLACK)


def _member_sums(x: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Per centroid, the sum of its vectors, and their number as a last component."""
    out = np.zeros((n, x.shape[1] + 1), np.int64)
    if len(x):
        order = np.argsort(of, kind="stable")
        found, begin = np.unique(of[order], return_index=True)
        out[found, :-1] = np.add.reduceat(x[order], begin)
        out[:, -1] = np.bincount(of, minlength=n)
    return out


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, order: list[Column], id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign integer vectors of one length to the nearest of k centroids (squared Euclidean distance, ties to the smaller number).

    Centroids 0, 1, ... start as the first k vectors in the given order; with fewer vectors there are fewer.
    Each round assigns all vectors and then moves every centroid to the mean of its vectors, rounded down;
    one without vectors stays. At the end, vectors are assigned once more.

    Returns two tables: id_column, cluster and distance (squared) of each vector, and cluster, centroid,
    inertia (sum of the distances of its vectors) of each centroid, k rows. Repeated rows count as often
    as they occur. Components of more than LARGEST, and vectors of different lengths or null, are an error.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    seeds = vectors.orderBy(*order, vector_column).select(vector_column).limit(k).toArrow()[vector_column].to_pylist()
    if not seeds:
        none = spark.createDataFrame([], "cluster int, centroid array<long>, inertia long")
        return vectors.select(id_column, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), none
    centroids = np.array(seeds, np.int64)
    width = centroids.shape[1]
    state = vectors.select(F.col(id_column).alias("_id"), F.col(vector_column).cast("array<long>").alias("x"), F.lit(0).alias("first"), F.lit(min(1, len(seeds) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    moved = np.zeros(len(centroids))
    for number in range(rounds + 1):

        def assign(batches: Iterator[pa.RecordBatch], centroids=centroids, moved=moved) -> Iterator[pa.RecordBatch]:
            others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
            for batch in batches:
                x = _rows(batch.column("x"), width)
                if len(x) and np.abs(x).max() > LARGEST:
                    raise ValueError(f"a vector has a component of more than {LARGEST}")
                first, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("first", "second", "upper", "lower"))
                upper = (upper + moved[first]) * (1 + SLACK)
                lower = lower * (1 - SLACK) - others[first] * (1 + SLACK)
                _assign(x, centroids, first, second, upper, lower)
                yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("x"), *map(pa.array, (first, second, upper, lower))], batch.schema.names)

        def sums(batches: Iterator[pa.RecordBatch], n=len(centroids)) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n, width + 1), np.int64)
            for batch in batches:
                total += _member_sums(_rows(batch.column("x"), width), batch.column("first").to_numpy(), n)
            cluster, part = np.divmod(np.arange(total.size), width + 1)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(total.ravel())], ["cluster", "part", "total"])

        path = f"{folder}/{number}"
        state.mapInArrow(assign, state.schema).write.parquet(path)
        state = spark.read.parquet(path)
        if number < rounds:
            found = state.select("first", "x").mapInArrow(sums, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum("total").alias("total")).toArrow()
            total = np.zeros((len(centroids), width + 1), np.int64)
            total[found["cluster"].to_numpy(), found["part"].to_numpy()] = found["total"].to_numpy()
            count = total[:, -1:]
            after = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)
            moved, centroids = np.sqrt(_squares(after, centroids).astype(float)) * (1 + SLACK), after

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column("first")
            distance = _squares(_rows(batch.column("x"), width), centroids[first.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("_id"), first, pa.array(distance)], ["_id", "first", "distance"])

    state = state.select("_id", "first", "x").mapInArrow(measure, state.select("_id", "first").schema.add("distance", "long"))
    inertia = {r["first"]: r["inertia"] for r in state.groupBy("first").agg(F.sum("distance").alias("inertia")).collect()}
    table = spark.createDataFrame([(i, c.tolist(), inertia.get(i, 0)) for i, c in enumerate(centroids)], "cluster int, centroid array<long>, inertia long")
    return state.select(F.col("_id").alias(id_column), F.col("first").alias("cluster"), "distance"), table
