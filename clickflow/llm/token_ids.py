"""Token ids of whole texts by a tokenizer that splits at white space, with every distinct word encoded once per worker.

Such a tokenizer gives a word the same ids wherever it stands, so the ids of a text are those of its words in a row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .words import Words, text_parts

#: Words encoded at once: the tokenizer's own results take far more memory than the ids.
ENCODED = 4096
#: Words that a worker remembers, at most; beyond that it starts anew.
REMEMBERED = 1_500_000


class WordTokenizer:
    """Ids of text columns. definition is the tokenizer's JSON text; it must lower-case A-Z, drop white space and split before a final full stop or comma."""

    def __init__(self, definition: str, with_spans: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._with_spans = with_spans
        self._check()
        self._forget()

    def _check(self) -> None:
        """Refuse a tokenizer that gives words other ids in a text than on their own."""

        def ids(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        words = ["The", "cat's", "hat", ",", "x=(7)", "Über", "and", "the", "end", "."]
        apart = [i for word in words for i in ids(word.lower() if word.isascii() else word)]
        if any(ids(text) != apart for text in ("The cat's\that, x=(7)\nÜber  and\v\fthe\r\nend.", " ".join(words) + " ")):
            raise ValueError("the tokenizer must lower-case A-Z, drop white space and split there and before a final stop")

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._begin = self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._spans = np.zeros((0, 2), np.int32)  # of each id, in bytes of its word

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encode = self._tokenizer.encode_batch if self._with_spans else self._tokenizer.encode_batch_fast  # the fast way has no offsets
        found = encode(words, add_special_tokens=False)
        ids = [x.ids for x in found]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._begin = np.insert(self._begin, at, len(self._ids) + np.cumsum(length) - length)
        self._length = np.insert(self._length, at, length)
        self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.uint32, length.sum())])
        if self._with_spans:
            self._spans = np.concatenate([self._spans, *(_byte_spans(word, x.offsets) for word, x in zip(words, found, strict=True))])

    def _encoded(self, text: pa.Array) -> Iterator[tuple]:
        for row, end, data, offsets in text_parts(text):
            words = Words(data, offsets, lower=True, split_stops=True)
            hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            if len(self._known) > REMEMBERED:
                self._forget()
            at = np.searchsorted(self._known, hashes)
            new = np.flatnonzero(np.append(self._known, np.uint64(0))[at] != hashes if len(self._known) else np.ones(len(hashes), bool))
            new = np.union1d(new, np.flatnonzero(at == len(self._known)))
            if len(new):
                raw = data.tobytes()
                for low in range(0, len(new), ENCODED):
                    some = new[low : low + ENCODED]
                    self._learn(hashes[some], [raw[words.start[i] : words.end[i]].decode() for i in first[some]])
                at = np.searchsorted(self._known, hashes)
            length, begin = self._length[at][which], self._begin[at][which]
            until = np.cumsum(length)
            at = np.repeat(begin - until + length, length) + np.arange(until[-1] if len(until) else 0)
            yield row, end, data, offsets, words, length, at, np.concatenate([[0], until])[words.first]

    def parts(self, text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First row, end row, the ids of their texts in a row, and where each text's ids begin."""
        for row, end, _, _, _, _, at, begin in self._encoded(text):
            yield row, end, self._ids[at], begin

    def spans(self, text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, end row, the bytes of their texts, where each text begins, and each token's first byte and the one after its last."""
        for row, end, data, offsets, words, length, at, _ in self._encoded(text):
            start = np.repeat(words.start, length)
            yield row, end, data, offsets, start + self._spans[at, 0], start + self._spans[at, 1]


def _byte_spans(word: str, offsets: list[tuple[int, int]]) -> np.ndarray:
    """Offsets in characters as offsets in bytes."""
    spans = np.array(offsets, np.int32).reshape(-1, 2)
    if word.isascii():
        return spans
    return np.concatenate([[0], np.cumsum([len(c.encode()) for c in word])]).astype(np.int32)[spans]


_made: dict[tuple[int, bool], WordTokenizer] = {}


def worker_tokenizer(definition: str, with_spans: bool = False) -> WordTokenizer:
    """This worker's tokenizer, with the words that it has seen in earlier tasks."""
    key = hash(definition), with_spans
    if key not in _made:
        _made.clear()
        _made[key] = WordTokenizer(definition, with_spans)
    return _made[key]
