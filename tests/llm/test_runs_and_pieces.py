"""Runs, sentence pieces and centroids against brute-force versions on small rows that the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickflow.llm import centroids, periodic, sentence_pieces
from clickflow.llm.centroids import cluster_vectors
from clickflow.llm.periodic import CommonPrefixes, collapse_runs
from clickflow.llm.queries import piece_model
from clickflow.llm.sentence_pieces import decode_pieces, encode_pieces


def test_common_prefixes():
    random_ = np.random.default_rng(0)
    for letters in (1, 2, 5):
        values = np.append(random_.integers(0, letters, 200), 99).astype(np.uint64)
        i, j = random_.integers(0, 201, (2, 400))
        i, j = i[i != j], j[i != j]
        alike = lambda a, b: next(k for k in range(201) if values[a + k] != values[b + k])
        assert CommonPrefixes(values)(i, j).tolist() == [alike(a, b) for a, b in zip(i, j, strict=True)]


def _runs(words, shortest, times):
    """Every stretch with its smallest period, tried one by one."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(shortest, times * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("tried", [1_000_000, 7])
def test_runs_are_collapsed(spark, monkeypatch, tried):
    monkeypatch.setattr(periodic, "TRIED", tried)
    chance = random.Random(1)
    texts = [None, "", " \n ", "one", "same " * 40, "a b " * 3 + "a"]  # made-up texts with stuck passages
    for _ in range(60):
        words = chance.choices("abcd", k=chance.randrange(80))
        stuck = chance.choices("abcd", k=chance.randrange(1, 12)) * chance.randrange(1, 6)
        texts.append("  ".join([*words, *stuck, *words[:9]]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for r in collapse_runs(rows, shortest=8, times=3).collect():
        words = (texts[r.doc_id] or "").split()
        runs = _runs(words, 8, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert ([tuple(run) for run in r.runs], r.n_words) == (runs, len(words))
        assert (r.text or "").split() == [w for i, w in enumerate(words) if i not in gone]
        assert (r.text is None) == (texts[r.doc_id] is None)


@pytest.mark.parametrize("remembered", [300_000, 3])
def test_pieces_are_those_of_the_library(spark, monkeypatch, remembered):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", remembered)
    chance = random.Random(2)
    texts = [None, "", " ", "▁", "a ", "  a  b", "x\ty\r\nz", "<s> </s>", "\0a", "é ﬁ 漢字かな 𝄞", "no-spaces" * 5000, " " * 300 + "end"]
    texts += ["".join(chance.choices("ab é▁ .\n漢", k=50)) for _ in range(100)]
    rows = spark.createDataFrame([(t, t, "x") for t in texts], "same string, text string, ids string")
    library = SentencePieceProcessor(model_proto=piece_model())
    for r in decode_pieces(encode_pieces(rows, piece_model()), piece_model()).collect():
        ids = library.encode(r.same or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) == (ids, library.decode(ids))


def test_models_that_change_texts_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(piece_model())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        sentence_pieces.ChunkTable(proto.SerializeToString())


@pytest.mark.parametrize("k", [1, 2, 7, 1000])
def test_clusters_are_those_of_comparing_everything(spark, k):
    x = np.random.default_rng(3).integers(-6, 7, (400, 3)) + np.arange(400)[:, None] % 4 * 5  # with ties and repeated vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<long>")
    found, table = cluster_vectors(rows, k, rounds=4, order=[F.col("vec_id")])
    centres = x[:k].copy()
    for n in range(5):
        squares = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if n < 4:
            centres = np.array([x[nearest == i].sum(axis=0) // max((nearest == i).sum(), 1) if (nearest == i).any() else c for i, c in enumerate(centres)])
    distance = squares.min(axis=1)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (nearest[i], distance[i]) for i in range(400)}
    assert {r.cluster: (r.centroid, r.inertia) for r in table.collect()} == {i: (c.tolist(), distance[nearest == i].sum()) for i, c in enumerate(centres)}


def test_bounds_leave_settled_vectors_alone(monkeypatch):
    x = np.array([[0, 0], [1, 0], [100, 0], [101, 0]])
    first, second, upper, lower = np.zeros(4, int), np.ones(4, int), np.full(4, np.inf), np.zeros(4)
    centres = np.array([[0, 0], [100, 0]])
    centroids._assign(x, centres, first, second, upper, lower)
    assert first.tolist() == [0, 0, 1, 1]
    monkeypatch.setattr(centroids, "_search", None)  # not needed again
    centroids._assign(x, centres, first, second, upper, lower)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(rows).count() == encode_pieces(rows, piece_model()).count() == 0
    found, table = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<long>"), 3, 2, [F.col("vec_id")])
    assert found.count() == table.count() == 0
