"""Groups of similar texts: an exact join on the Jaccard similarity of their word shingles.

A document is the set of its shingles. Two sets can only be similar enough if they differ in few
shingles, so they must meet in the first ones of a common order. Shingles are classed by how many
documents have them, and the rare class comes first in that order:

- *Rare shingles* are indexed one by one. As many as could all be missing from a similar set,
  and one more, are enough.
- Sets with too few rare shingles extend their prefix into the *frequent class*, which is indexed by
  combinations of two neighbours in the order. One difference breaks at most two combinations,
  so the prefix holds two for every difference that similarity allows, and one more.

Pairs that meet in a rare shingle are held against each other's parity bits, a bound on the number of
differences, and then compared in full. Sets that meet in combinations form families, mostly of
near copies; each family is compared in blocks that return only what ties their members together, so
that its pairs are never listed. Equal sets are one node throughout.

Shingles and sets are compared by 64-bit hashes. The filters that tasks get may admit too much, so they
only decide what else is looked at, never what is left out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ..session import checkpoint_root
from .components import connected_components
from .filters import admits, hash_filter, row_key
from .words import Words, mix, text_parts

#: A shingle counts as frequent from so many documents on. Any value gives the same groups.
FREQUENT = 32
#: Slots, as a power of two, in which a task notes the shingles that it has seen. It only passes on those that it sees again.
SEEN_BITS = 25
#: Parity bits of a set, at least and at most: as many as it has shingles, rounded up to a power of two.
PARITY = 1 << 10, 1 << 17
#: Sets of a family that are compared with as many others at once.
BLOCK = 256
#: Rows of a list that is sent to all tasks, at most; a longer one is joined by a shuffle.
SENT = 100_000

_U = np.uint64


class _Sets:
    """Sets of shingle hashes of some documents, each in ascending order: set i is hashes[begin[i]:begin[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n: int, lower: bool):
        runs, begin = Words(data, offsets, lower).runs(n, short=True)
        docs = len(offsets) - 1
        order = np.argsort(runs)
        doc = np.repeat(np.arange(docs, dtype=np.uint16), np.diff(begin))[order]  # text_parts holds fewer documents
        by_doc = np.argsort(doc, kind="stable")
        doc, runs = doc[by_doc], runs[order[by_doc]]
        new = np.append(True, (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1]))[: len(runs)]
        self.hashes, self.doc = runs[new], doc[new].astype(np.int64)
        self.begin = np.searchsorted(self.doc, np.arange(docs + 1))
        self.size = np.diff(self.begin)
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(self.hashes))])
        self.node = mix(sums[self.begin[1:]] - sums[self.begin[:-1]] + self.size.astype(_U))


def _sets(batches: Iterator[pa.RecordBatch], n: int, lower: bool) -> Iterator[tuple[pa.RecordBatch, _Sets]]:
    for batch in batches:
        for row, end, data, offsets in text_parts(batch.column("_text")):
            yield batch.slice(row, end - row), _Sets(data, offsets, n, lower)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if getattr(x, "dtype", None) == _U else x) for x in columns.values()], list(columns))


def _frequent(documents: DataFrame, n: int, lower: bool) -> np.ndarray:
    """A filter of the shingles that many documents have."""

    def repeated(batches):
        times_seen = np.zeros(1 << SEEN_BITS, np.uint8)  # by hash: never, once, more often
        for _, sets in _sets(batches, n, lower):
            found, times = np.unique(sets.hashes, return_counts=True)
            slot = found & _U(len(times_seen) - 1)
            before = times_seen[slot]
            again = times + before > 1
            times_seen[slot] = 1 + again
            yield _batch(shingle=found[again], n=(times + (before == 1))[again])

    found = documents.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return hash_filter(found.where(F.col("n") >= FREQUENT), "shingle")


def _mistaken(described: DataFrame, copies: DataFrame, copied: np.ndarray) -> DataFrame:
    """The keys (hash) of texts that a filter of copied ones admits although they have no copies."""

    def admitted(batches):
        for batch in batches:
            yield batch.filter(pa.array(admits(copied, batch.column("node").to_numpy().view(_U))))

    return described.where("size > 0").select(F.col("_row").alias("hash"), "node").mapInArrow(admitted, "hash long, node long").join(copies, "node", "left_anti")


def _signatures(documents: DataFrame, n: int, percent: int, lower: bool, frequent: np.ndarray, copied: np.ndarray, first: np.ndarray) -> DataFrame:
    """What each set is indexed by, but for keys that only it has.

    common says whether key is a combination; place and before are its place among rare shingles and the one before it.
    """

    def index(batches):
        for batch, sets in _sets(batches, n, lower):
            key = batch.column("_row").to_numpy().view(_U)
            chosen = ~admits(copied, sets.node) | admits(first, key)
            often = admits(frequent, sets.hashes)
            missing = sets.size - (percent * sets.size + 99) // 100  # of a set's shingles, at most
            apart = (100 - percent) * sets.size // percent  # shingles that only one of two sets has, at most
            rare = np.flatnonzero(~often & chosen[sets.doc])
            doc = sets.doc[rare]
            rares = np.bincount(doc, minlength=len(sets.size))
            place = np.arange(len(rare)) - (np.cumsum(rares) - rares)[doc]
            before = np.where(place > 0, np.roll(sets.hashes[rare], 1), _U(0))
            some = (place <= missing[doc]) & (apart[doc] > 0)
            doc = doc[some]
            yield _batch(key=sets.hashes[rare][some], node=sets.node[doc], size=sets.size[doc], place=place[some], before=before[some], common=np.zeros(len(doc), bool))
            more = np.flatnonzero(often & (chosen & (rares <= missing) & (apart > 0))[sets.doc])
            if len(more):
                doc = sets.doc[more]
                many = np.bincount(doc, minlength=len(sets.size))
                place = np.arange(len(more)) - (np.cumsum(many) - many)[doc]
                some = np.flatnonzero((place > 0) & (place <= 2 * np.maximum(apart - rares, 0)[doc] + 1))
                doc = doc[some]
                pair = mix(mix(sets.hashes[more[some - 1]]) + sets.hashes[more[some]])
                yield _batch(key=pair, node=sets.node[doc], size=sets.size[doc], place=place[some], before=np.zeros(len(doc), _U), common=np.ones(len(doc), bool))

    def keys(batches):
        for batch in index(batches):
            found, times = np.unique(batch.column("key").to_numpy().view(_U), return_counts=True)
            yield _batch(hash=mix(found), n=times)

    counts = documents.mapInArrow(keys, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    shared = hash_filter(counts.where("n > 1"))

    def met(batches):
        for batch in index(batches):
            yield batch.filter(pa.array(admits(shared, mix(batch.column("key").to_numpy().view(_U)))))

    return documents.mapInArrow(met, "key long, node long, size long, place long, before long, common boolean").checkpoint()


def _block_links(percent: int):
    """Ties between the sets of one pair of blocks."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, lists = table["node"].to_numpy(), table["shingles"].combine_chunks()
        size = lists.value_lengths().to_numpy()
        found, token, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        doc, shared = np.repeat(np.arange(len(node)), size), np.flatnonzero(times > 1)
        column = np.full(len(found), -1)
        column[shared] = np.arange(len(shared))
        column, both = column[token], np.zeros((len(node), len(node)), np.float32)
        order = np.argsort(column, kind="stable")
        for low in range(0, len(shared), 8192):
            some = order[slice(*np.searchsorted(column, [low, low + 8192], sorter=order))]
            has = np.zeros((len(node), 8192), np.float32)
            has[doc[some], column[some] - low] = 1
            both += has @ has.T
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(linked, True)
        label, last = np.arange(len(node)), None
        while last is None or (label != last).any():
            last, label = label, np.where(linked, label[None, :], len(node)).min(axis=1)
        return pa.table({"a": node, "b": node[label]}).filter(pa.array(node != node[label]))

    return link


def _grouped(documents: DataFrame, n: int, percent: int, lower: bool, id_column: str, text_column: str) -> DataFrame:
    """Every row's key (_row), id (_id), number of shingles (size), group (a hash) and the smallest id in that (least)."""
    checkpoint_root(documents.sparkSession)
    keyed = documents.select(row_key(id_column, text_column).alias("_row"), F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    texts = keyed.select("_row", "_text")

    def describe(batches):
        for batch, sets in _sets(batches, n, lower):
            width = np.clip(1 << np.ceil(np.log2(np.maximum(sets.size, 1))).astype(np.int64), *PARITY)
            begin = np.concatenate([[0], np.cumsum(width)])
            slot = begin[sets.doc] + (sets.hashes.astype(np.int64) & (width[sets.doc] - 1))
            bits = np.packbits((np.bincount(slot, minlength=begin[-1]) & 1).astype(bool)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(begin // 64, pa.int32()), pa.array(bits))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("_id"), pa.array(sets.node.view(np.int64)), pa.array(sets.size), lists], ["_row", "_id", "node", "size", "parity"])

    schema = keyed.select("_row", "_id").schema.add("node", "long").add("size", "long").add("parity", ArrayType(LongType()))
    described = keyed.mapInArrow(describe, schema).checkpoint()
    nodes = described.where("size > 0").groupBy("node").agg(F.min("_row").alias("hash"), F.min("_id").alias("_id"), F.count("*").alias("copies"))
    copies = nodes.where("copies > 1").checkpoint()
    copied = hash_filter(copies, "node")
    first = hash_filter(copies) | hash_filter(_mistaken(described, copies, copied))
    index = _signatures(texts, n, percent, lower, _frequent(texts, n, lower), copied, first)

    # Sets that share a rare shingle, unless the one before it is shared too: then they meet earlier.
    rare = index.where("not common").select("key", "node", "size", "place", "before")
    other = rare.toDF("key", "node2", "size2", "place2", "before2")
    near = rare.join(other, "key").where(f"node < node2 and (before <> before2 or before = 0) and 100 * least(size, size2) >= {percent} * greatest(size, size2) and (100 + {percent}) * (place + place2) <= (100 - {percent}) * (size + size2)")
    pairs = near.select("node", "node2").distinct()
    parity = described.where("size > 0").select("node", "size", "parity").dropDuplicates(["node"])
    pairs = pairs.join(parity, "node").join(parity.toDF("node2", "size2", "parity2"), "node2")

    def fitted(bits: str, other: str) -> Column:
        """The parity bits of a set at the width of another one, whose size is at least half of its own."""
        half = F.size(bits) / 2
        folded = F.zip_with(F.slice(bits, 1, half.cast("int")), F.slice(bits, (half + 1).cast("int"), half.cast("int")), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(other), folded).otherwise(F.col(bits))

    differences = F.aggregate(F.zip_with(fitted("parity", "parity2"), fitted("parity2", "parity"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    pairs = pairs.where((100 + percent) * differences <= (100 - percent) * (F.col("size") + F.col("size2"))).select("node", "node2").checkpoint()

    # Sets that share a combination of frequent shingles.
    common = index.where("common").select("key", "node").distinct().checkpoint()
    least = common.groupBy("key").agg(F.min("node").alias("b"))
    families = connected_components(common.join(least, "key").select(F.col("node").alias("a"), "b"))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = families.join(sizes, "component").select("node", "component", "blocks", F.expr("pmod(node, blocks)").alias("own"))

    wanted = pairs.select("node").union(pairs.select("node2")).union(families.select("node")).distinct()
    some = hash_filter(wanted, "node")

    def contents(batches):
        for batch, sets in _sets(batches, n, lower):
            chosen = admits(some, sets.node) & (~admits(copied, sets.node) | admits(first, batch.column("_row").to_numpy().view(_U)))
            lists = pa.ListArray.from_arrays(pa.array(sets.begin, pa.int32()), pa.array(sets.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(sets.node.view(np.int64)), lists], ["node", "shingles"]).filter(pa.array(chosen))

    full = texts.mapInArrow(contents, "node long, shingles array<long>").join(wanted, "node", "left_semi").checkpoint()
    shared = F.size(F.array_intersect("shingles", "shingles2"))
    verified = pairs.join(full, "node").join(full.toDF("node2", "shingles2"), "node2").where(100 * shared >= percent * (F.size("shingles") + F.size("shingles2") - shared)).select(F.col("node").alias("a"), F.col("node2").alias("b"))
    blocks = member.join(full, "node").select("node", "shingles", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = blocks.select("node", "shingles", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    ties = blocks.groupBy("component", "i", "j").applyInArrow(_block_links(percent), "a long, b long")

    groups = connected_components(verified.union(ties))
    smallest = groups.join(nodes, "node").groupBy("component").agg(F.min("_id").alias("least"))
    found = nodes.join(groups, "node", "left").join(smallest, "component", "left").select("node", F.coalesce("component", "node").alias("group"), F.coalesce("least", "_id").alias("least"))
    return described.join(found, "node", "left").select("_row", "_id", "size", "group", "least")


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80, lower: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more. percent is over 50.

    Words are separated by white space; lower folds A-Z. A document's set holds its distinct runs of
    n words, or its whole sequence where it has fewer. Documents without words are in no group.
    Returns every document's id, n_shingles (long) and component_id: the smallest id that it is
    linked to, directly or through others, itself included. Repeated rows are repeated.
    """
    rows = _grouped(documents, n, percent, lower, id_column, text_column)
    return rows.select(F.col("_id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "_id").alias("component_id"))


def first_of_groups(documents: DataFrame, n: int = 5, percent: int = 80, lower: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each group of similar_groups: the one with the smallest id, or any where all ids are null.

    Groups are told apart by their texts, so ids may be null or repeated. Documents without words all stay.
    """
    rows = _grouped(documents, n, percent, lower, id_column, text_column).where("size > 0").groupBy("group", "_row").agg(F.min("_id").alias("_id"), F.count("*").alias("times")).checkpoint()
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_row")).alias("first")).select("first._row", F.lit(True).alias("stays"))
    # Most rows are alone in their group; only the others are listed.
    others = rows.join(first, "_row", "left").select("_row", F.coalesce("stays", F.lit(False)).alias("stays"), "times").where("not stays or times > 1").checkpoint()
    others = F.broadcast(others) if others.count() <= SENT else others
    key = "_row"
    while key in map(str.lower, documents.columns):  # a column of the caller's
        key = f"_{key}"
    others, keyed = others.withColumnRenamed("_row", key), documents.withColumn(key, row_key(id_column, text_column))
    repeated = keyed.join(others.where("stays"), key, "left_semi").dropDuplicates([key])
    return keyed.join(others, key, "left_anti").select(documents.columns).union(repeated.select(documents.columns))
