"""Toxicity scores from a lexicon, its misspellings, and the words around each match.

The lexicon is learned: word beginnings that occur in toxic labelled documents and hardly anywhere else.
It is held as a trie. The Levenshtein automaton for one edit runs over that trie instead of over a
text: each state is the set of trie nodes, with edits spent, that the letters read so far can lead to.
As there are few such sets, they are compiled into one table, and every word of a text is read once,
letter by letter, whatever the size of the lexicon. A word matches exactly if it begins with a term,
and as a misspelling if the whole word is one edit away from a long enough term.

Each match is scored in its context window: whether quotation marks stand around it, which speaks for a
quotation, and whether other matches are near, which speaks for abuse. A logistic regression on
these sums, fitted on the same labelled documents, gives the score.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample, texts_and_labels
from .words import Words, text_parts

#: Labelled documents of either label that a model is fitted on, at most.
SAMPLE = 2500
#: Terms of a lexicon, at most, unless told otherwise: the ones in most toxic documents.
TERMS = 200
#: Shortest and longest term, and the shortest whose misspellings count, in letters.
SHORTEST, LONGEST, LONG = 4, 12, 5
#: Letters before and after a match that its context window holds.
CONTEXT = 30
#: Characters of text handled at once.
PART = 2_000_000

_QUOTES = "\"'`«»‘’‚“”„"
_DEAD, _EXACT, _MISSPELLED, _START = range(4)


def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(i).isalpha() for i in range(0x110000)), np.uint8).copy()


@dataclass
class Automaton:
    """next[state, class] for the letter classes in kind: 0 ends a word, 1 is a letter of no term."""

    kind: np.ndarray
    next: np.ndarray


def compile_lexicon(terms: list[str]) -> Automaton:
    """Intersect the trie of the terms with the Levenshtein automaton of one edit."""
    children: list[dict[str, int]] = [{}]
    ends: list[int] = [0]  # the term's length where a term ends
    for term in terms:
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append(0)
            node = children[node][letter]
        ends[node] = len(term)
    alphabet = sorted({letter for term in terms for letter in term})

    def reach(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Also the states that skipping a letter of a term leads to; none that another one covers."""
        full = states | {(child, 1) for node, edits in states if not edits for child in children[node].values()}
        return frozenset((n, e) for n, e in full if not e or (n, 0) not in full)

    first = reach({(0, 0)})
    numbers, waiting, table = {first: _START}, [first], {}
    while waiting:
        state = waiting.pop()
        row = [_MISSPELLED if any(ends[n] >= LONG for n, _ in state) else _DEAD]
        for letter in [None, *alphabet]:
            after = set()
            for node, edits in state:
                if letter in children[node]:
                    after.add((children[node][letter], edits))
                if not edits:
                    after |= {(node, 1), *((child, 1) for child in children[node].values())}
            if any(ends[n] and not e for n, e in after):
                row.append(_EXACT)
            elif not after:
                row.append(_DEAD)
            else:
                after = reach(after)
                if after not in numbers:
                    numbers[after] = len(numbers) + _START
                    waiting.append(after)
                row.append(numbers[after])
        table[numbers[state]] = row
    out = np.zeros((len(numbers) + _START, len(alphabet) + 2), np.int32)
    for number, row in table.items():
        out[number] = row
    kind = _letters()
    for i, letter in enumerate(alphabet):
        kind[ord(letter)] = i + 2
    return Automaton(kind, out)


def _quotation_marks(code: np.ndarray, letter: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of quotation marks. A mark between two letters of a text is an apostrophe, as in "don't"."""
    marks = np.flatnonzero(np.isin(code, [ord(c) for c in _QUOTES]))
    apostrophe = letter[marks - 1] & letter[marks + 1] & ~np.isin(marks, offsets) & ~np.isin(marks + 1, offsets)
    return marks[~apostrophe]


def _matches(automaton: Automaton, texts: list[str]) -> np.ndarray:
    """Per text, what its matches sum up to: exact and misspelled ones, outside and inside quotations, and near others."""
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    kind = np.append(automaton.kind[code], 0)
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1]] = inside[offsets[:-1]]
    at = np.flatnonzero(begins)
    stop = offsets[np.searchsorted(offsets, at, "right")]
    start, state, step, found, how = at, np.full(len(at), _START), at, [], []
    while len(at):
        state = automaton.next[state, np.where(step < stop, kind[step], 0)]
        done = (state == _EXACT) | (state == _MISSPELLED)
        found.append(at[done])
        how.append(state[done])
        on = state >= _START
        at, state, step, stop = at[on], state[on], step[on] + 1, stop[on]
    found, how = np.concatenate([start[:0], *found]), np.concatenate([np.zeros(0, np.int64), *how])
    order = np.argsort(found)
    found, how = found[order], how[order]
    doc = np.searchsorted(offsets, found, "right") - 1
    low, high = np.maximum(found - CONTEXT, offsets[doc]), np.minimum(found + CONTEXT, offsets[doc + 1])
    marks = _quotation_marks(code, inside, offsets) if len(found) else found
    quoted = (np.searchsorted(marks, found) > np.searchsorted(marks, low)) & (np.searchsorted(marks, high) > np.searchsorted(marks, found))
    near = np.searchsorted(found, high) - np.searchsorted(found, low) > 1
    sums = [np.bincount(doc[some], minlength=len(texts)) for some in ((how == _EXACT) & ~quoted, (how == _MISSPELLED) & ~quoted, (how == _EXACT) & quoted, (how == _MISSPELLED) & quoted, near)]
    return np.log1p(np.stack(sums, axis=1).astype(float))


def _parts(text: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for value in text:
        held.append((value.as_py() or "").lower())
        size += len(held[-1])
        if size > PART:
            yield held
            held, size = [], 0
    yield held


def learn_terms(texts: list[str], toxic: list[int], most: int = TERMS) -> list[str]:
    """Word beginnings that mark toxic texts: in several of them, and at least 20 times as common there as elsewhere."""

    def beginnings(text: str) -> set[str]:
        words = {w for w in "".join(c if c.isalpha() else " " for c in text.lower()).split() if len(w) >= SHORTEST}
        return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}

    bad = Counter(b for text, label in zip(texts, toxic, strict=True) if label for b in beginnings(text))
    n_bad = max(1, sum(map(bool, toxic)))
    bad = Counter({b: n for b, n in bad.items() if n >= max(3, n_bad // 100)})
    good = Counter(b for text, label in zip(texts, toxic, strict=True) if not label for b in beginnings(text) & bad.keys())
    n_good = max(1, len(toxic) - n_bad)
    # A beginning that nearly always goes on in the same way isn't yet the whole term.
    goes_on = {b[:-1] for b, n in bad.items() if n >= 0.9 * bad.get(b[:-1], math.inf)}
    marks = {b for b, n in bad.items() if n / n_bad >= 20 * good[b] / n_good and b not in goes_on}
    terms = [b for b in marks if not any(b[:n] in marks for n in range(SHORTEST, len(b)))]
    return sorted(terms, key=lambda b: (-bad[b], b))[:most]


def _unlike(texts: list[str]) -> np.ndarray:
    """One text of each group of near copies, which would lend each other's words false weight: copies mostly share their smallest hash of five words."""
    least = []
    for _, _, data, offsets in text_parts(pa.array(texts, pa.string())):
        runs, begin = Words(data, offsets).runs(5, short=True)
        least.append(np.minimum.reduceat(np.append(runs, np.uint64(0)), begin[:-1]) if len(begin) > 1 else runs[:0])
    return np.sort(np.unique(np.concatenate([np.zeros(0, np.uint64), *least]), return_index=True)[1])


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def scores(self, automaton: Automaton, texts: list[str]) -> np.ndarray:
        x = _matches(automaton, texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", sample: int = SAMPLE, totals: dict[int, int] | None = None, most_terms: int = TERMS) -> ToxicityModel:
    """Learn the lexicon and the weights from at most `sample` rows of either label (0 or 1).

    Each label's share in all rows is kept by weighting its sample. If labelled is itself a sample,
    totals gives the number of rows of each label that it was taken from. The lexicon holds at most
    most_terms terms; every worker compiles it, so its size decides how long that takes.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull())
    if totals is None:
        totals = dict(rows.groupBy(label_column).count().collect())
    texts, labels = [], []
    for label in (0, 1):
        text, own = texts_and_labels(bounded_sample(rows.where(F.col(label_column) == label), sample, text_column), text_column, label_column)
        texts += text.to_pylist()
        labels += own
    unlike = _unlike(texts)
    texts, labels = [texts[i] for i in unlike], [labels[i] for i in unlike]
    # Half of the sample gives the terms, the other half the weights, so that these don't trust terms seen by chance.
    terms = learn_terms(texts, labels, most_terms)
    early = learn_terms(texts[::2], labels[::2], most_terms)
    automaton = compile_lexicon(early)
    late = [t.lower() for t in texts[1::2]]
    x = np.concatenate([np.zeros((0, 5)), *(_matches(automaton, late[i : i + 200]) for i in range(0, len(late), 200))])
    x, y = np.column_stack([np.ones(len(x)), x]), np.array(labels[1::2], float)
    share = np.array([totals.get(int(label), 0) / max(1, labels.count(int(label))) for label in y])
    weights, ridge = np.zeros(6), np.diag([1e-3, 1, 1, 1, 1, 1]) * (share.mean() if len(share) else 1)
    prior = np.array([0, 1, 0, 0, 0, 0.0])  # without evidence, an exact match outside quotations speaks for toxicity
    for _ in range(30 if len(y) else 0):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge @ (weights - prior)
        weights = weights - np.linalg.solve((x.T * (share * (p * (1 - p) + 1e-6))) @ x + ridge, slope)
    return ToxicityModel(terms, weights if len(y) else np.array([-2, 2, 0, 0, 0, 0.0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add score (double, 0 to 1) for every whole text; it replaces a column of that name. Null counts as empty."""
    kept = [c for c in documents.columns if c != "score"]
    packed = documents.select(F.struct(*kept).alias("_doc"), F.col(text_column).alias("_text"))
    terms = model.terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_lexicon(terms)
        for batch in batches:
            found = np.concatenate([model.scores(automaton, part) for part in _parts(batch.column("_text")) if part] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(found)], ["_doc", "score"])

    out = packed.mapInArrow(score, packed.select("_doc").schema.add("score", "double"))
    return out.select(*[F.col("_doc")[c].alias(c) for c in kept], "score")
