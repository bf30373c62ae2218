"""Removal of repeated passages by blocks that are cut by content.

The whole corpus is cut into *blocks*, which are matched whole; no longest matches are sought. Each
window of `window` consecutive words is led by the smallest hash among its phrases of PHRASE
words; windows in a row that are led by the same phrase form one block. As a passage's blocks
depend on its words alone, equal passages are cut alike wherever they stand.

1. Phrases are counted over all documents. Only blocks led by a repeated phrase go on.
2. Blocks are indexed by their words. A document's blocks that the index also has from elsewhere
   are repeated, with every window in them.
3. Another block may differ from all others but share its leading phrase with
   some: its windows are looked up one by one, as a repeat may cover a part of it.

Both lookups count with partial sums, and the counts are written before rows are joined with them: Spark
splits a join's skewed partitions only if nothing but a shuffle comes before it. So a passage in a third of
all documents costs its tasks no more than any other. Phrases, blocks and windows are compared by 64-bit hashes; blocks and windows
together with the phrase that leads them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .filters import admits, hash_filter, row_key
from .words import Words, mix, run_hashes, text_parts, without_words

#: Words of a phrase that can lead a window.
PHRASE = 16


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of some documents: their words, the hash of each block's leading phrase, its first window, and the window after its last."""
    phrase = min(PHRASE, window)
    words = Words(data, offsets)
    phrases, begin = words.runs(phrase)
    n = np.maximum(np.diff(words.first) - window + 1, 0)
    least, at, size = phrases, np.arange(len(phrases)), 1
    while size < window - phrase + 1:  # leftmost smallest phrase of ever longer spans
        step = min(size, window - phrase + 1 - size)
        right = least[step:] < least[: len(least) - step]
        least, at, size = np.where(right, least[step:], least[: len(least) - step]), np.where(right, at[step:], at[: len(at) - step]), size + step
    starts = np.arange(n.sum()) + np.repeat(begin[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    leads = at[starts]
    first = np.flatnonzero(np.diff(leads, prepend=-1))
    in_words = starts + np.repeat(words.first[:-1] - begin[:-1], n)
    low = in_words[first]
    return words, phrases[leads[first]], low, low + np.diff(first, append=len(leads))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns.values()], list(columns))


def _parts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[Words, np.ndarray, dict[str, np.ndarray]]]:
    """Words, leading phrases and the following of each block: document, first and end window, and a hash of its place."""
    for batch in batches:
        keys = batch.column("_row").to_numpy()
        for row, end, data, offsets in text_parts(batch.column("_text")):
            words, phrase, low, high = _blocks(data, offsets, window)
            doc = np.searchsorted(words.first, low, "right") - 1
            start, key = low - words.first[doc], keys[row:end][doc]
            place = mix(key.view(np.uint64) + mix(start.astype(np.uint64) + np.uint64(1)))
            yield words, phrase, {"_row": key, "low": start, "high": start + high - low, "place": place, "at": low}


def repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Find the windows of `window` words that start more than once in all documents.

    documents has the columns _row (a key) and _text. Returns _row, low, high: that document's
    windows from number low up to high, without it, are repeated.
    """
    checkpoint_root(documents.sparkSession)

    def phrases(batches):
        for _, phrase, _ in _parts(batches, window):
            found, n = np.unique(phrase, return_counts=True)
            yield _table(hash=found, n=n)

    counts = documents.mapInArrow(phrases, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    shared = hash_filter(counts.where("n > 1"))

    def blocks(batches):
        for words, phrase, block in _parts(batches, window):
            some = admits(shared, phrase)
            low, length = block.pop("at")[some], (block["high"] - block["low"])[some]
            yield _table(phrase=phrase[some], block=run_hashes(words.hash, low, low + length + window - 1), **{k: v[some] for k, v in block.items()})

    found = documents.mapInArrow(blocks, "phrase long, block long, _row long, low long, high long, place long").checkpoint()
    index = found.groupBy("phrase", "block").agg(F.count("*").alias("n"), F.min("place").alias("hash")).checkpoint()
    factors = found.join(index.where("n > 1"), ["phrase", "block"]).select("_row", "low", "high")

    # One block of each kind under a phrase that leads several kinds.
    several = index.groupBy("phrase").agg(F.count("*").alias("kinds")).where("kinds > 1")
    boundary = hash_filter(index.join(several, "phrase"))

    def windows(batches):
        for words, phrase, block in _parts(batches, window):
            some = np.flatnonzero(admits(boundary, block["place"]))
            length = (block["high"] - block["low"])[some]
            of = np.repeat(some, length)
            step = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)
            low = block["at"][of] + step
            yield _table(phrase=phrase[of], words=run_hashes(words.hash, low, low + window), _row=block["_row"][of], low=block["low"][of] + step)

    single = documents.mapInArrow(windows, "phrase long, words long, _row long, low long").checkpoint()
    again = single.groupBy("phrase", "words").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    return factors.union(single.join(again, ["phrase", "words"]).select("_row", "low", F.col("low") + 1))


def remove_repeats(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts anywhere else.

    All copies of a repeated passage go, also those within one document. Windows are judged on the
    input, not on what is left. The rest of each text stays as it is, white space included.
    Returns all rows and columns, with the text replaced, and n_words and n_removed (long), which
    replace columns of these names. A null text stays null and has no words. Repeated rows repeat
    each other.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    keyed = documents.select(row_key(id_column, text_column).alias("_row"), F.col(text_column).alias("_text"), F.struct(*[c for c in kept if c != text_column]).alias("_doc"))
    spans = repeated_windows(keyed.select("_row", "_text"), window).groupBy("_row").agg(F.collect_list("low").alias("_low"), F.collect_list("high").alias("_high"))
    joined = keyed.join(spans, "_row", "left").select("_doc", "_text", "_low", "_high")

    def cut(batches):
        for batch in batches:
            for row, end, data, offsets in text_parts(batch.column("_text")):
                part = batch.slice(row, end - row)
                words = Words(data, offsets)
                low, high = part.column("_low"), part.column("_high")
                first = np.repeat(words.first[:-1], low.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                edge = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edge, low.flatten().to_numpy() + first, 1)
                np.add.at(edge, high.flatten().to_numpy() + first + window - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                text, removed = without_words(part.column("_text"), data, offsets, words, gone), np.concatenate([[0], np.cumsum(gone)])[words.first]
                yield pa.RecordBatch.from_arrays([part.column("_doc"), text, pa.array(np.diff(words.first)), pa.array(np.diff(removed))], ["_doc", "_text", "n_words", "n_removed"])

    out = joined.mapInArrow(cut, joined.select("_doc", "_text").schema.add("n_words", "long").add("n_removed", "long"))
    return out.select(*[F.col("_text").alias(c) if c == text_column else F.col("_doc")[c].alias(c) for c in kept], "n_words", "n_removed")
