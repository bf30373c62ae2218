"""Runs: stretches of a text that repeat with a short period, found through longest common prefixes.

In a run of period p, each word equals the one p words before it. For every period, pairs of words p apart
are tried on a grid so wide that each run holds a grid point; the wider the period, the wider the grid,
so their number grows with n log n. From a pair of equal words, the run reaches as far as the texts
from there on, and the texts up to there, stay alike.

How far two places are alike takes an index of suffixes, but only of those that begin at a place whose
number modulo 13 is in a difference cover: any two places reach two such ones after the same step of
12 words at most. These suffixes are sorted in blocks of 13 words by prefix doubling, and a sparse table
gives the least number of blocks that neighbours between two suffixes share. So a comparison takes
a few words before the sampled places, one lookup, and a few words behind the last common block.

All texts of a part are indexed together. Words and blocks are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from .words import Words, run_hashes, text_parts, without_words

#: A difference cover: every number modulo CYCLE is the difference of two of its members.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Grid points tried at once.
TRIED = 1_000_000

_IN_COVER = np.isin(np.arange(CYCLE), COVER)
# Steps from places i and j, given modulo CYCLE, to the next two that are both in the cover.
_STEP = np.array([[min(t for t in range(CYCLE) if _IN_COVER[(i + t) % CYCLE] and _IN_COVER[(j + t) % CYCLE]) for j in range(CYCLE)] for i in range(CYCLE)])


class CommonPrefixes:
    """Longest common prefixes of any two suffixes of an array of 64-bit hashes, the last of which occurs only once."""

    def __init__(self, values: np.ndarray):
        self._values = values
        n = len(values)
        places = np.concatenate([np.arange(i, n, CYCLE) for i in COVER])  # a place's next block follows it
        self._index = np.zeros(n, np.int32)
        self._index[places] = np.arange(len(places))
        blocks = run_hashes(values, places, np.minimum(places + CYCLE, n))
        ranks = [np.unique(blocks, return_inverse=True)[1].astype(np.int32)]
        while ranks[-1].max() < len(places) - 1:  # suffixes that still share their first 2 ** level blocks
            width = 1 << (len(ranks) - 1)
            after = np.append(ranks[-1][width:], np.zeros(min(width, len(places)), np.int32))
            ranks.append(np.unique(ranks[-1].astype(np.int64) * len(places) + after, return_inverse=True)[1].astype(np.int32))
        self._rank = ranks[-1]
        order = np.argsort(self._rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            rank = ranks[level]
            same = rank[np.minimum(a, len(rank) - 1)] == rank[np.minimum(b, len(rank) - 1)]
            common[same] += 1 << level
            a[same] += 1 << level
            b[same] += 1 << level
        self._least = [common]
        while 2 << (len(self._least) - 1) <= len(common):
            half = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whole blocks that sampled suffixes share."""
        i, j = self._rank[self._index[i]], self._rank[self._index[j]]
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(i), np.int64)
        for found in np.unique(level):
            some = np.flatnonzero(level == found)
            least = self._least[found]
            out[some] = np.minimum(least[low[some]], least[high[some] - (1 << found)])
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values from i on equal those from j on; no i may equal its j."""
        values, out = self._values, np.zeros(len(i), np.int64)
        step = _STEP[i % CYCLE, j % CYCLE]
        alike = np.arange(len(i))
        ready = []
        for t in range(CYCLE):
            reached = step[alike] == t
            ready.append(alike[reached])
            alike = alike[~reached]
            alike = alike[values[i[alike] + t] == values[j[alike] + t]]
            out[alike] = t + 1
        ready = np.concatenate(ready)
        out[ready] += CYCLE * self._blocks(i[ready] + out[ready], j[ready] + out[ready])
        while len(ready):
            ready = ready[values[i[ready] + out[ready]] == values[j[ready] + out[ready]]]
            out[ready] += 1
        return out


def _grid(begin: np.ndarray, size: np.ndarray, shortest: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places, and others one period further, so that each run has a pair of equal words among them."""
    periods = np.where(size >= shortest, size // times, 0)
    doc = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    wide = np.maximum((times - 1) * period, shortest - period)
    until = np.cumsum(-(-(size[doc] - period) // wide))
    for low in range(0, int(until[-1]) if len(until) else 0, TRIED):
        point = np.arange(low, min(low + TRIED, until[-1]))
        which = np.searchsorted(until, point, "right")
        before = np.where(which > 0, until[which - 1], 0)
        place = begin[doc[which]] + (point - before) * wide[which]
        yield place, place + period[which]


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = 24, times: int = 3) -> np.ndarray:
    """The runs of some documents, whose words have the given hashes; document i has words first[i] to first[i + 1].

    Returns rows of document, first word (from 0), length and period, in this order.
    """
    docs, size = len(first) - 1, np.diff(first)
    # A value of its own stands before, between and after the documents, so that no two places are alike beyond them.
    spots = first + np.arange(docs + 1)
    values = np.zeros(len(words) + docs + 1, np.uint64)
    inside = np.ones(len(values), bool)
    inside[spots] = False
    found, values[inside] = np.unique(words, return_inverse=True)
    values[spots] = len(found) + np.arange(docs + 1, dtype=np.uint64)
    out = [np.zeros((0, 4), np.int64)]
    ahead = behind = None
    for i, j in _grid(spots[:-1] + 1, size, shortest, times):
        same = values[i] == values[j]
        i, j = i[same], j[same]
        if not len(i):
            continue
        ahead = ahead or CommonPrefixes(values)
        behind = behind or CommonPrefixes(values[::-1])
        back = behind(len(values) - i, len(values) - j)
        length = back + ahead(i, j) + j - i
        long = length >= np.maximum(shortest, times * (j - i))
        doc = np.searchsorted(spots, i[long]) - 1
        out.append(np.stack([doc, (i - back)[long] - spots[doc] - 1, length[long], (j - i)[long]], axis=1))
    rows = np.unique(np.concatenate(out), axis=0)
    # The same stretch also repeats with multiples of its period: the smallest one comes first.
    new = (np.diff(rows[:, :3], axis=0, prepend=-1) != 0).any(axis=1) if len(rows) else np.zeros(0, bool)
    rows = rows[new]
    return rows[np.lexsort([rows[:, 3], rows[:, 1], rows[:, 0]])]


def collapse_runs(documents: DataFrame, shortest: int = 24, times: int = 3, text_column: str = "text") -> DataFrame:
    """Find stretches of words that repeat with a period, and keep only their first period.

    A run is a stretch of at least `shortest` words, and at least `times` (2 or more) times its smallest
    period, that no neighbouring word extends with the same period. A word goes if any run contains it after that run's
    first period. The rest of each text stays as it is, white space included.

    Returns all rows and columns, with the text replaced, and n_words (long) and runs (start as a word
    number from 0, length and period, by start and period), which replace columns of these names.
    A null text stays null and has no words or runs.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "runs")]
    packed = documents.select(F.struct(*[c for c in kept if c != text_column]).alias("_doc"), F.col(text_column).alias("_text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_parts(batch.column("_text")):
                words = Words(data, offsets)
                runs = find_runs(words.hash, words.first, shortest, times)
                doc, start, length, period = runs.T
                edge = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edge, words.first[doc] + start + period, 1)
                np.add.at(edge, words.first[doc] + start + length, -1)
                text = without_words(batch.column("_text").slice(row, end - row), data, offsets, words, np.cumsum(edge[:-1]) > 0)
                each = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(end - row + 1)), pa.int32()), each)
                yield pa.RecordBatch.from_arrays([batch.column("_doc").slice(row, end - row), text, pa.array(np.diff(words.first)), lists], ["_doc", "_text", "n_words", "runs"])

    out = packed.mapInArrow(collapse, packed.select("_doc", "_text").schema.add("n_words", "long").add("runs", DataType.fromDDL("array<struct<start: long, length: long, period: long>>")))
    return out.select(*[F.col("_text").alias(c) if c == text_column else F.col("_doc")[c].alias(c) for c in kept], "n_words", "runs")
