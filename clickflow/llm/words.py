"""Words of whole text batches as numpy arrays: boundaries, 64-bit word hashes and hashes of runs of words.

A word is a maximal run of bytes other than space and the control characters 9 to 13, in
UTF-8. All documents of an Arrow batch are handled together, without a Python loop over words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Text bytes and documents handled at once; larger batches are cut between documents.
BATCH_BYTES, BATCH_ROWS = 250_000, 4096

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


_BYTE = mix(np.arange(1, 257, dtype=_U))
_BYTE_LOWER = _BYTE[_LOWER]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash values[start:end] for each start and end; equal runs get equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(_U))


class Words:
    """The words of some documents: bytes from start to end, and hash; document i has words first[i] to first[i + 1].

    lower folds A-Z. split_stops makes a full stop or comma that ends a word, right after a letter A-Z, a word of its own.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, split_stops: bool = False):
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = _SPACE[data]
        inside = ~gap
        begins = inside[1:-1] & gap[:-2]
        stops = inside[1:-1] & gap[2:]
        cut = offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        begins[cut] = inside[1:-1][cut]  # a word ends where its document ends
        stops[cut - 1] = inside[1:-1][cut - 1]
        if split_stops:
            apart = np.flatnonzero(stops & _STOP[data])
            apart = apart[(apart > 0) & ~begins[apart]]
            apart = apart[_LETTER[data[apart - 1]]]
            begins[apart] = stops[apart - 1] = True
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = run_hashes((_BYTE_LOWER if lower else _BYTE)[data], self.start, self.end)

    def runs(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within one document, and where each document's runs begin.

        With short, a document of fewer words, but at least one, has its whole sequence as its one run.
        """
        words = np.diff(self.first)
        counts = np.maximum(words - n + 1, np.minimum(words, 1) if short else 0)
        begin = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(begin[-1]) + np.repeat(self.first[:-1] - begin[:-1], counts)
        ends = np.minimum(starts + n, np.repeat(self.first[1:], counts))
        return run_hashes(self.hash, starts, ends), begin


def text_parts(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column between documents into parts of about BATCH_BYTES and at most BATCH_ROWS: first row, end row, bytes, offsets. Null is empty."""

    def buffers(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        kind = np.int64 if pa.types.is_large_string(part.type) else np.int32
        return np.frombuffer(part.buffers()[1] or bytes(8), kind)[part.offset : part.offset + len(part) + 1], np.frombuffer(part.buffers()[2] or b"", np.uint8)

    until, row = buffers(text)[0], 0
    while row < len(text):
        end = max(row + 1, min(row + BATCH_ROWS, int(np.searchsorted(until, int(until[row]) + BATCH_BYTES, "right")) - 1))
        part = text.slice(row, end - row)
        offsets, data = buffers(part.fill_null("") if part.null_count else part)  # the column is not copied as a whole
        yield row, end, data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]
        row = end


def without_words(text: pa.Array, data: np.ndarray, offsets: np.ndarray, words: Words, gone: np.ndarray) -> pa.Array:
    """A column of texts, given also as bytes and offsets, without the words marked in gone and the white space after them. Null stays null."""
    if not gone.any():
        return text
    last = np.isin(np.arange(len(gone)), words.first[1:] - 1)
    until = np.where(last, words.end, np.append(words.start[1:], len(data)))
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.start[gone]] += 1
    edge[until[gone]] -= 1
    stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
    at = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
    return pc.if_else(text.is_null(), None, pa.StringArray.from_buffers(len(text), pa.py_buffer(at), pa.py_buffer(data[stays])))
