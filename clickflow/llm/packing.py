"""Packing of tokenized documents into sequences of a fixed length by a grouping genetic algorithm.

Documents longer than a sequence are cut; their full pieces fill sequences by themselves. All other
pieces are dealt into cells of about CELL pieces, each packed on its own. A cell's candidate packings
live on several islands, which are separate tasks. There, a child takes over one parent and injects
whole well-filled sequences of another: sequences that held the same pieces are dissolved, and the
pieces this displaces go where they fit best, longest first. After each age, the best packing of every
island moves on to the next island. A cell that has reached the least possible number of sequences
is left alone.
"""

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .token_ids import worker_tokenizer

#: Pieces of a cell, on average.
CELL = 4096
ISLANDS, AGES = 3, 2
#: Packings on an island, and children of an age.
POPULATION, CHILDREN = 4, 12
#: Share of the sequences of a parent that a child injects.
INJECTED = 0.3

Bins = list[list[int]]


def best_fit(lengths: list[int], items: list[int], capacity: int, bins: Bins) -> Bins:
    """Add items, given longest first, each to the fullest sequence that still holds it, or to a new one."""
    space: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    free = 0  # bit n: some sequence has n free
    for number, held in enumerate(bins):
        left = capacity - sum(lengths[i] for i in held)
        space[left].append(number)
        free |= 1 << left
    for item in items:
        need = lengths[item]
        fits = free >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            number = space[left].pop()
            if not space[left]:
                free ^= 1 << left
        else:
            left, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        space[left - need].append(number)
        free |= 1 << (left - need)
    return bins


def _fitness(lengths: list[int], bins: Bins) -> tuple[int, int]:
    """Fewer sequences, then more uneven ones, whose free space is of more use."""
    return -len(bins), sum(sum(lengths[i] for i in held) ** 2 for held in bins)


def _child(lengths: list[int], one: Bins, other: Bins, capacity: int, chance: random.Random) -> Bins:
    full = sorted(other, key=lambda held: -sum(lengths[i] for i in held) * chance.uniform(0.9, 1))
    injected = full[: max(1, int(len(full) * INJECTED * chance.random()))]
    taken = {i for held in injected for i in held}
    kept = [held for held in one if taken.isdisjoint(held)]
    # The worst-filled sequences are dissolved too, to make room for a better fit.
    kept.sort(key=lambda held: sum(lengths[i] for i in held))
    loose = kept[: 1 + len(kept) // 50]
    kept = kept[len(loose) :]
    displaced = set(range(len(lengths))) - taken - {i for held in kept for i in held}
    return best_fit(lengths, sorted(displaced, key=lambda i: -lengths[i]), capacity, [*map(list, injected), *map(list, kept)])


def evolve(lengths: list[int], settlers: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing of an island after an age. lengths must descend."""
    chance = random.Random(seed)
    people = [*settlers]
    least = -(-sum(lengths) // capacity)
    if not people:
        people = [best_fit(lengths, list(range(len(lengths))), capacity, [])]
    while len(people) < POPULATION and min(map(len, people)) > least:
        rough = sorted(range(len(lengths)), key=lambda i: -lengths[i] * chance.uniform(0.8, 1))
        people.append(best_fit(lengths, rough, capacity, []))
    for _ in range(CHILDREN):
        people.sort(key=lambda bins: _fitness(lengths, bins), reverse=True)
        if len(people[0]) <= least:
            break
        one, other = chance.sample(people[:POPULATION], 2)
        people = [*people[:POPULATION], _child(lengths, one, other, capacity, chance)]
    return max(people, key=lambda bins: _fitness(lengths, bins))


def _numbers(bins: Bins, n: int) -> list[int]:
    out = [0] * n
    for number, held in enumerate(bins):
        for i in held:
            out[i] = number
    return out


def _bins(numbers: list[int]) -> Bins:
    out: Bins = [[] for _ in range(max(numbers) + 1)]
    for i, number in enumerate(numbers):
        out[number].append(i)
    return out


def token_pieces(documents: DataFrame, definition: str, capacity: int = 2048, end: int = 0, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with the id `end`, and cut those longer than capacity.

    definition is a tokenizer's JSON text (see WordTokenizer). Returns the id column, piece (int,
    from 0), start and length (long, in ids) and ids_crc32 (long) of the piece's ids as unsigned
    little-endian 32-bit numbers; with_ids adds these bytes as ids. A null text is empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition)
        for batch in batches:
            for row, _, ids, begin in tokenizer.parts(batch.column("_text")):
                out = [], [], [], [], [], []
                for i in range(len(begin) - 1):
                    own = np.append(ids[begin[i] : begin[i + 1]], np.uint32(end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        data = own[start : start + capacity]
                        for held, value in zip(out, (row + i, piece, start, len(data), zlib.crc32(data), data.tobytes() if with_ids else None), strict=True):
                            held.append(value)
                columns = [batch.column("_id").take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()), *(pa.array(x, pa.int64()) for x in out[2:5]), pa.array(out[5], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "piece", "start", "length", "ids_crc32", "ids"])

    named = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    schema = named.select("_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long").add("ids", "binary")
    out = named.mapInArrow(pieces, schema).withColumnRenamed("_id", id_column)
    return out if with_ids else out.drop("ids")


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Place pieces of 1 to capacity tokens (column length) in as few sequences as can be found.

    Adds sequence_id (long) and offset (long): the piece's place there; a sequence has no gaps.
    Columns of these names are replaced.
    """
    checkpoint_root(pieces.sparkSession)
    items = pieces.drop("sequence_id", "offset").withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    loose = items.where(F.col("length") < capacity)
    cells = max(1, -(-loose.count() // CELL))
    cell = F.pmod(F.xxhash64("_item"), F.lit(cells)).cast("long")
    held = loose.groupBy(cell.alias("cell")).agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "_item")), asc=False).alias("items"))
    islands = held.select("cell", F.col("items.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array().cast("array<array<int>>").alias("settlers"))

    def age(number: int):
        def live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    best = evolve(row["lengths"], [_bins(x) for x in row["settlers"]], capacity, hash((seed, number, row["cell"], row["island"])))
                    yield pa.RecordBatch.from_pylist([row | {"settlers": [_numbers(best, len(row["lengths"]))], "sequences": len(best)}], pa.schema([*batch.schema, ("sequences", pa.int32())]))

        return live

    schema = "cell long, lengths array<int>, island int, settlers array<array<int>>, sequences int"
    for number in range(AGES):
        if number:  # the best of every island moves on to the next one
            moved = islands.select("cell", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("settlers").alias("newcomers"))
            islands = islands.join(moved, ["cell", "island"]).select("cell", "lengths", "island", F.concat("settlers", "newcomers").alias("settlers"))
        islands = islands.repartition("cell", "island").mapInArrow(age(number), schema).checkpoint()
    best = islands.groupBy("cell").agg(F.min_by(F.col("settlers")[0], F.struct("sequences", "island")).alias("numbers"))
    placed = held.join(best, "cell").select("cell", F.explode(F.arrays_zip("items", "numbers")).alias("at")).select("cell", F.col("at.items._item").alias("_item"), F.col("at.items.length").alias("_length"), F.col("at.numbers").cast("long").alias("number"))
    before = F.sum("_length").over(Window.partitionBy("cell", "number").orderBy("_item").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.select("_item", (F.col("number") * cells + F.col("cell")).alias("sequence_id"), F.coalesce(before, F.lit(0)).cast("long").alias("offset"))
    return items.join(placed, "_item", "left").withColumns({"sequence_id": F.coalesce("sequence_id", -1 - F.col("_item")), "offset": F.coalesce("offset", F.lit(0).cast("long"))}).drop("_item")
