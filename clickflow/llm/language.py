"""Language identification by averaged embeddings of hashed subwords.

Every run of three bytes, with everything but letters folded to a space, falls into one of BUCKETS
buckets with an embedding of its own. A text is the average of its embeddings, which a linear softmax
turns into probabilities. Both are trained by stochastic gradient descent on a bounded sample of
labelled documents, on whole texts and on short pieces of them. A temperature, fitted on part of the
sample that training doesn't see, makes the probabilities match how often they are right.

Probabilities only compare the learned languages: a text in another one can still look much more like
one of them than like the rest. So a text is rejected by how familiar it is, which is the mean log
frequency of its subwords in the language predicted for it. The least familiarity is set on the part
of the sample that training doesn't see, whatever the number of languages.

As all steps are linear up to the softmax, one row of numbers per bucket is all that prediction needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import sample_of_each, texts_and_labels
from .words import text_parts

BUCKETS, WIDTH = 4096, 16
#: Different texts of each language that a model is fitted on, and texts in all, at most.
SAMPLE, TOTAL = 600, 24_000
#: Share of texts in learned languages that may be rejected.
REJECTED = 0.01
#: Bytes of the short pieces that training also sees.
PIECE = 120
#: What texts without a letter are said to be written in.
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each document has a subword of each bucket. Spaces follow each document's end."""
    b = _FOLD[data]
    second, third = np.append(b[1:], np.uint32(32)), np.append(b[2:], np.full(min(len(b), 2), 32, np.uint32))
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second[last] = third[last] = third[last - 1] = 32
    mixed = (b * np.uint32(0x9E3779B1)) ^ (second * np.uint32(0x85EBCA77)) ^ (third * np.uint32(0xC2B2AE3D))
    bucket = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    docs = len(offsets) - 1
    bucket += np.repeat(np.arange(docs) * BUCKETS, np.diff(offsets))
    return np.bincount(bucket, minlength=docs * BUCKETS).reshape(docs, BUCKETS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Calibrated logits by bucket and language.
    logits: np.ndarray
    #: Log frequencies by bucket and language, and the least mean of them that a text is accepted with.
    frequency: np.ndarray
    least: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each text's language, its probability, and whether the text is familiar enough."""
        means = counts @ np.hstack([self.logits, self.frequency]) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        p = _softmax(means[:, : len(self.languages)])
        found = p.argmax(axis=1)
        return found, p.max(axis=1), means[np.arange(len(p)), len(self.languages) + found] >= self.least


def fit(text: pa.Array, labels: list[str], epochs: int = 40, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Train on labelled texts. With no labelled text, the model only knows UNKNOWN."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros((BUCKETS, 1), np.float32), 0.0)
    random, x, of, size = np.random.default_rng(seed), [], [], []
    for row, end, data, offsets in text_parts(text):
        at = offsets[:-1] + (random.random(end - row) * np.maximum(np.diff(offsets) - PIECE, 0)).astype(np.int64)
        for begin, stop in ((offsets[:-1], offsets[1:]), (at, np.minimum(at + PIECE, offsets[1:]))):
            for low in range(0, end - row, 512):
                cut = [data[i:j] for i, j in zip(begin[low : low + 512], stop[low : low + 512], strict=True)]
                counts = _counts(np.concatenate(cut), np.concatenate([[0], np.cumsum([len(c) for c in cut])]))
                x.append((counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32))
                of.append(np.arange(row + low, row + low + len(cut)))
                size.append(counts.sum(axis=1).astype(np.float32))
    x, of, size = np.concatenate(x), np.concatenate(of), np.concatenate(size)
    y = np.array([languages.index(label) for label in labels])[of]
    seen = of % 5 != 0
    times = np.stack([size[some] @ x[some] + 0.5 for some in (seen & (y == i) for i in range(len(languages)))], axis=1)
    frequency = np.log(times / times.sum(axis=0)).astype(np.float32)
    familiar = x[~seen] @ frequency
    spread = x.mean(axis=0) ** 0.5 + 1e-3  # so that frequent subwords don't drown the others
    x /= spread
    embed = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, len(languages)), np.float32)
    rows = np.flatnonzero(seen)
    for _ in range(epochs if len(languages) > 1 else 0):
        random.shuffle(rows)
        for low in range(0, len(rows), 32):
            some = rows[low : low + 32]
            hidden = x[some] @ embed
            wrong = _softmax(hidden @ out)
            wrong[np.arange(len(some)), y[some]] -= 1
            wrong /= len(some)
            back = wrong @ out.T
            out -= rate * hidden.T @ wrong
            embed -= rate * x[some].T @ back
    logits = embed @ out
    held, truth = x[~seen] @ logits, y[~seen]
    loss = {t: -np.log(_softmax(held * t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in 2.0 ** np.arange(-4, 5, 0.5)}
    least = np.quantile(familiar[np.arange(len(held)), held.argmax(axis=1)], REJECTED)
    return LanguageModel(languages, (logits / spread[:, None] * min(loss, key=loss.get)).astype(np.float32), frequency, float(least))


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on at most `sample` different texts of each language, fewer where TOTAL is reached before."""
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    languages = rows.select(F.count_distinct(lang_column)).first()[0]
    return fit(*texts_and_labels(sample_of_each(rows, lang_column, min(sample, TOTAL // max(languages, 1)), text_column), text_column, lang_column))


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Adds lang_pred, score (the calibrated probability) and accepted (boolean), which replace
    columns of these names. Texts that are null or have no letter get UNKNOWN, 0 and false; texts
    unlike those of the learned languages are not accepted either.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "accepted")]
    at = documents.columns.index(text_column)
    packed = documents.select(F.struct(*documents.columns).alias("_doc"), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores, familiar = [], [], []
            for row, end, data, offsets in text_parts(batch.column("_doc").field(at)):
                for low in range(0, end - row, 512):
                    some = offsets[low : low + 513]
                    for held, values in zip((found, scores, familiar), model.predict(_counts(data[some[0] : some[-1]], some - some[0])), strict=True):
                        held.append(values)
            none = pc.invert(batch.column("_letter"))
            lang = pa.array(model.languages).take(pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))
            score = pc.if_else(none, 0.0, pa.array(np.concatenate([*scores, np.zeros(0)]).astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pc.if_else(none, UNKNOWN, lang), score, pa.array(np.concatenate([*familiar, np.zeros(0, bool)]))], ["_doc", "lang_pred", "score", "_familiar"])

    out = packed.mapInArrow(predict, packed.select("_doc").schema.add("lang_pred", "string").add("score", "double").add("_familiar", "boolean"))
    return out.select(*[F.col("_doc")[c].alias(c) for c in kept], "lang_pred", "score", ((F.col("lang_pred") != UNKNOWN) & F.col("_familiar")).alias("accepted"))
