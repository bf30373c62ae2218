"""Stages of the corpus pipeline, chained on small made-up documents."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clickflow.llm.queries import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(80))


def test_one_row_of_each_group_outlives_the_removal_of_repeats(spark):
    a, b, c, d, e, f = map(_text, range(6))
    # Repeated rows, copies without an id, and different texts that share an id or have none.
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (None, b + " end"), (4, c), (4, d), (5, c), (None, e), (None, e), (None, f)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in rows], SCHEMA)
    one = corpus_pipeline.one_of_each_group(spark, docs, "")
    left = corpus_pipeline.without_repeats(spark, one, "")
    expected = [(1, a), (3, b), (4, c), (4, d), (None, e), (None, f)]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(expected, key=str)


def test_sequences_hold_the_tokens(spark):
    texts = [_text(seed) for seed in range(5)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_str(word_tokenizer())
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.sequences(spark, docs, "").collect()}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
