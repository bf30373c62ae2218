"""Near-duplicate vectors by an exact metric range join.

On the unit sphere, a cosine of at least c is a Euclidean distance of at most r = sqrt(2 - 2 c). Pivots
partition the vectors: each belongs to the cell of its nearest pivot. A vector also visits another cell
if a vector there could be within r. By the triangle inequality, that takes a difference of its distances
to both pivots of at most 2 r; the distance to the plane between them says so more sharply. Of two cells,
one visits the other, so every pair meets once. Cells are joined independently; a cell with many vectors
is split into blocks that visit each other. A block's visitors come in chunks, each of which meets the
block in a task of its own, so that no task holds more than a block and a chunk. A task returns the number
of links of each of its vectors and what ties them together, never its pairs.

Equal vectors are one node with a number of copies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components
from .vectors import distances, matrix, pivots, usable

#: Vectors of a block, on average, and pivots, at most.
BLOCK, PIVOTS = 1024, 512
#: Visitors that a block meets at once, on average, at most.
VISITORS = 8192
#: What single precision can be off by.
SLACK = 1e-5


def _unit(x: np.ndarray) -> np.ndarray:
    scaled = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _link(least: float):
    """Links between a block's own vectors, in its first chunk only, and between those and a chunk of its visitors."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        order = np.argsort(~own, kind="stable")
        node, copies, own = node[order], copies[order], own[order]
        x = _unit(matrix(table["vector"].combine_chunks())[order])
        small, links, label = x.astype(np.float32), np.zeros(len(x), np.int64), np.arange(len(x))
        owned, again = int(own.sum()), table.num_rows > 0 and table["chunk"][0].as_py() > 0
        for low in range(0, owned, 256):
            high, since = min(low + 256, owned), owned if again else low
            cosine = small[low:high] @ small[since:].T  # each pair once
            a, b = np.nonzero(cosine >= least - SLACK)
            a, b = a + low, b + since
            a, b = a[a < b], b[a < b]
            unsure = np.flatnonzero(cosine[a - low, b - since] < least + SLACK)
            wrong = unsure[np.einsum("ij,ij->i", x[a[unsure]], x[b[unsure]]) < least]
            a, b = np.delete(a, wrong), np.delete(b, wrong)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while (label[a] != label[b]).any():
                lower = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], lower)
                np.minimum.at(label, label[b], lower)
                np.minimum.at(label, a, lower)
                np.minimum.at(label, b, lower)
                label = label[label]
        while (label != label[label]).any():
            label = label[label]
        some = (links > 0) | (label != np.arange(len(x)))
        return pa.table({"node": node[some], "links": links[some], "root": node[label][some]})

    return link


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link all pairs of vectors with at least this cosine, in double precision, and group them.

    Vectors that are null or zero, or hold null or non-finite components, link with nothing. All others
    must have one length. Returns for every row its id, n_links (long: other vectors linked directly),
    component_id (long: the smallest id reachable by links, itself included) and kept (boolean: whether
    that is its own).
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    fit = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    nodes = rows.where(fit).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    count = nodes.count()
    centres = pivots(nodes, min(PIVOTS, -(-count // BLOCK)), "node", "vector")
    centres = _unit(centres) if len(centres) else centres
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = np.maximum(distances(centres, centres), 1e-9)
        numbers = np.arange(len(centres))
        for batch in batches:
            far = distances(_unit(matrix(batch.column("vector"))), centres)
            cell = far.argmin(axis=1)
            plane = (far**2 - far.min(axis=1)[:, None] ** 2) / (2 * between[cell])
            ahead = (cell[:, None] - numbers) % len(centres)
            half = 2 * ahead
            visits = (plane <= radius) & (ahead > 0) & ((half < len(centres)) | ((half == len(centres)) & (cell[:, None] > numbers)))
            row, to = np.nonzero(visits)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(cell) + 1)), pa.int32()), pa.array(to))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), lists], [*batch.schema.names, "cell", "visited"])

    if not count:
        nodes = nodes.limit(0)
    placed = nodes.mapInArrow(nearest, f"vector {nodes.schema['vector'].dataType.simpleString()}, node long, copies long, cell long, visited array<long>").checkpoint()
    # Of at most PIVOTS cells: their vectors, and those that visit from other cells.
    members = dict(placed.groupBy("cell").count().collect())
    guests = dict(placed.select(F.explode("visited").alias("cell")).groupBy("cell").count().collect())
    cells = range(max(1, len(centres)))
    sizes = {i: -(-n // BLOCK) for i, n in members.items()}
    blocks = F.array(*[F.lit(sizes.get(i, 0)) for i in cells])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.element_at(blocks, (F.col("cell") + 1).cast("int"))))

    def targets(cell, first):
        last = F.element_at(blocks, (cell + 1).cast("int")) - 1
        return F.when(first <= last, F.transform(F.sequence(first.cast("long"), last.cast("long")), lambda b: F.struct(cell.alias("cell"), b.alias("block")))).otherwise(F.array().cast("array<struct<cell:bigint,block:bigint>>"))

    visits = F.concat(targets(F.col("cell"), F.col("block")), F.flatten(F.transform("visited", lambda c: targets(c, F.lit(0)))))
    met = placed.select("vector", "node", "copies", F.struct("cell", "block").alias("home"), F.explode(visits).alias("at")).select("vector", "node", "copies", "at.*", (F.col("at.cell") == F.col("home.cell")).alias("same"), (F.col("at.block") == F.col("home.block")).alias("level"))
    met = met.select("vector", "node", "copies", "cell", "block", (F.col("same") & F.col("level")).alias("own"))
    # A block is visited from other cells and from the earlier blocks of its own.
    at = (F.col("cell") + 1).cast("int")
    other, earlier = (F.element_at(F.array(*[F.lit(float(n)) for n in some]), at) for some in ([guests.get(i, 0) for i in cells], [members.get(i, 0) / sizes.get(i, 1) for i in cells]))
    chunks = F.greatest(F.ceil((other + F.col("block") * earlier) / VISITORS), F.lit(1))
    chunk = F.when(F.col("own"), F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(F.array(F.pmod(F.xxhash64("node", F.lit("chunk")), chunks)))
    met = met.select("*", F.explode(chunk).alias("chunk"))
    found = met.groupBy("cell", "block", "chunk").applyInArrow(_link(cosine), "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = nodes.join(links, "node", "left").join(groups, "node", "left").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(fit).join(nodes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~fit).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
