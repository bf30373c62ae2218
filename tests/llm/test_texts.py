"""Text operators against brute-force versions on small rows that the tests build, odd ones included."""

import os
import random
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import queries, similar_texts, toxicity
from clickflow.llm.language import UNKNOWN, _counts, fit_languages, identify_languages
from clickflow.llm.packing import best_fit, evolve, pack_pieces, token_pieces
from clickflow.llm.repeats import remove_repeats
from clickflow.llm.samples import sample_of_each
from clickflow.llm.similar_texts import first_of_groups, similar_groups
from clickflow.llm.toxicity import compile_lexicon, fit_toxicity, score_toxicity
from clickflow.llm.token_fields import count_field_tokens
from clickflow.llm.token_ids import WordTokenizer
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, _row string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with null, empty, blank, repeated and very long ones."""
    chance = random.Random(1)
    word = lambda: "".join(chance.choices("abcdeé", k=3))
    passage = [word() for _ in range(40)]
    out = [None, "", " \n\t ", "one", "one two", "same same " * 60, " ".join(passage), " ".join(passage)]
    for n in range(40):
        own = [word() for _ in range(chance.randrange(5, 90))]
        out.append(" ".join([*own, *passage[n % 9 :], word() + "."]))
        own[len(own) // 2] = "Changed"
        out.append("\n".join([*own, *passage[n % 9 :], word() + "."]))
    out.append(" ".join(word() for _ in range(30_000)))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_repeated_windows_go(documents, texts):
    n = 12
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + n]) for w in words for i in range(len(w) - n + 1))
    got = {r.doc_id: r for r in remove_repeats(documents, window=n).collect()}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - n + 1) if seen[tuple(w[k : k + n])] > 1 for j in range(k, k + n)}
        assert (got[i].text or "").encode().split() == [x for j, x in enumerate(w) if j not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i]._row) == (len(w), len(gone), "x")
    assert got[0].text is None


@pytest.mark.parametrize(("frequent", "bits"), [(2, 25), (32, 25), (32, 10)])
def test_similar_groups(documents, texts, frequent, bits, monkeypatch):
    monkeypatch.setattr(similar_texts, "FREQUENT", frequent)
    # With small filters, most texts are taken for copies of others at first.
    monkeypatch.setattr(similar_texts, "hash_filter", partial(similar_texts.hash_filter, bits=bits))
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in words]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents, n=3, percent=80).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_columns_of_the_caller_stay(documents):
    kept = first_of_groups(documents).collect()
    assert {(r._row, r.n_words) for r in kept} == {("x", "y")}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == 0
    assert similar_groups(empty).count() == 0
    assert identify_languages(empty, fit_languages(empty, lang_column="_row")).count() == 0


def test_languages_are_told_apart(spark):
    chance = random.Random(2)
    made = lambda letters: " ".join("".join(chance.choices(letters, k=5)) for _ in range(30))
    rows = spark.createDataFrame([(made("abcdef" if i % 2 else "uvwxyz"), "a" if i % 2 else "u") for i in range(200)], "text string, lang string")
    model = fit_languages(rows)
    new = spark.createDataFrame([(made("abcdef"),), (made("uvwxyz"),), (None,), ("12 !",)], "text string")
    assert [r.lang_pred for r in identify_languages(new, model).collect()] == ["a", "u", UNKNOWN, UNKNOWN]


def test_neighbours_do_not_change_a_prediction():
    texts = [b"ab", b"", b"c", b"hello world"]
    alone = [_counts(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    together = _counts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert (together == np.array(alone)).all()


def test_each_language_gives_its_own_sample(spark):
    # Thousands of copies of one made-up text, and a rare language.
    rows = spark.createDataFrame([("copied", "a")] * 3000 + [(f"text {i}", "a") for i in range(50)] + [("rare", "b")], "text string, lang string")
    assert Counter(r.lang for r in sample_of_each(rows, "lang", 20, "text").collect()) == {"a": 20, "b": 1}


@pytest.mark.parametrize("learned", [["abcdef"], ["abcdef", "uvwxyz"], ["abcdef", "uvwxyz", "acegik", "bdfhjl", "mnopqr"]])
def test_texts_in_unlearned_languages_are_rejected(spark, learned):
    chance = random.Random(5)
    made = lambda letters: " ".join("".join(chance.choices(letters, k=5)) for _ in range(30))
    model = fit_languages(spark.createDataFrame([(made(letters), letters) for letters in learned for _ in range(100)], "text string, lang string"))
    new = spark.createDataFrame([(made(letters), letters) for letters in [*learned, "ghistu"] for _ in range(20)], "text string, lang string")
    accepted = Counter(r.lang for r in identify_languages(new, model).where("accepted").collect())
    assert accepted["ghistu"] == 0 and all(accepted[letters] >= 18 for letters in learned)


def _read(automaton, word):
    state = 3
    for letter in [*word, " "]:
        state = automaton.next[state, automaton.kind[ord(letter)]]
        if state < 3:
            return int(state)


def test_automaton_reads_misspellings():
    automaton = compile_lexicon(["trash", "scum"])
    words = {"trash": 1, "trashes": 1, "trsh": 2, "tzrash": 2, "trasx": 2, "tr": 0, "scum": 1, "scm": 0, "trzzh": 0}
    assert {w: _read(automaton, w) for w in words} == words


def test_apostrophes_do_not_quote():
    automaton = compile_lexicon(["trash"])
    # Made-up insults: outside quotation marks, and inside them.
    texts = ["you're trash and that's it", "'", "he said \"trash\" again", "it's", "'trash'", "trash"]
    found = toxicity._matches(automaton, texts) > 0
    assert found[:, 0].tolist() == [True, False, False, False, False, True]
    assert found[:, 2].tolist() == [False, False, True, False, True, False]
    assert (found == np.concatenate([toxicity._matches(automaton, [t]) > 0 for t in texts])).all()


def test_a_lexicon_holds_as_many_terms_as_asked():
    marks = ["abcdef", "ghijkl", "mnopqr"]
    texts = [f"{mark} filler" for mark in marks * 5] + ["filler"] * 15
    assert [len(toxicity.learn_terms(texts, [1] * 15 + [0] * 15, most)) for most in (1, 2, 9)] == [1, 2, 3]


def test_toxic_texts_score_higher(spark):
    chance = random.Random(3)
    filler = lambda: " ".join("".join(chance.choices("abcdefg", k=6)) for _ in range(20))
    rows = [(filler() + (" vermin" if i % 4 == 0 else "") + ".", int(i % 4 == 0)) for i in range(400)]  # made-up labels
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(filler() + " vermin",), (filler(),), (None,), ("",)], "text string")
    scores = [r.score for r in score_toxicity(new, model).collect()]
    assert scores[0] > 0.3 > max(scores[1:])


def test_sampled_labels_keep_their_share(spark, scratch, monkeypatch):
    chance = random.Random(6)
    filler = lambda: " ".join("".join(chance.choices("abcdefg", k=6)) for _ in range(20))
    rows = [(i, filler() + (" vermin" if i % 10 == 0 else ""), int(i % 10 == 0)) for i in range(600)]  # made-up labels
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(toxicity, "SAMPLE", 40)  # fewer than either label has
    # A logistic regression's scores are the share of toxic rows on average.
    assert abs(np.mean([r.score for r in queries.document_toxicity(spark, scratch).collect()]) - 0.1) < 0.05


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_pieces_and_sequences(documents, texts, definition):
    rows = pack_pieces(token_pieces(documents, definition, capacity=64, with_ids=True), capacity=64).collect()
    tokenizer, got, sequences = Tokenizer.from_str(definition), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.ids_crc32 == zlib.crc32(r.ids)
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for held in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(held))])
        assert [offset for offset, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64


def test_evolution_never_loses_a_piece():
    chance = random.Random(4)
    lengths = sorted((chance.randrange(20, 70) for _ in range(300)), reverse=True)
    first = best_fit(lengths, list(range(300)), 100, [])
    best = evolve(lengths, [], 100, seed=1)
    assert sorted(i for held in best for i in held) == list(range(300))
    assert all(sum(lengths[i] for i in held) <= 100 for held in best) and len(best) <= len(first)


def test_tokenizers_that_look_beyond_words_are_refused():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


@pytest.mark.parametrize("rule", ["start", "most"])
def test_tokens_go_to_fields_by_the_rule(documents, texts, definition, rule):
    low, high = F.least(F.lit(2), F.length("text")), F.least(F.lit(9), F.length("text"))
    cuts = [("a", F.lit(0), low), ("b", low, high), ("c", high, F.length("text"))]
    fields = F.array(*[F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end")) for name, start, end in cuts])
    got = {(r.doc_id, r.field): r.n_tokens for r in count_field_tokens(documents, definition, fields, rule).collect()}
    tokenizer, expected = Tokenizer.from_str(definition), {}
    for i, text in enumerate(texts):
        if text is None:
            continue
        bounds = [0, min(2, len(text)), min(9, len(text)), len(text)]
        expected |= {(i, name): 0 for name in "abc"}
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            shares = [max(0, min(end, bounds[f + 1]) - max(start, bounds[f])) for f in range(3)]
            chosen = shares.index(max(shares)) if rule == "most" else next(f for f in range(3) if shares[f])
            expected[i, "abc"[chosen]] += 1
    assert got == expected


def test_fields_add_up_to_the_text(documents, texts, definition):
    cut = F.least(F.lit(7), F.length("text"))
    fields = F.array(F.struct(F.lit("a").alias("name"), F.lit(0).alias("start"), cut.alias("end")), F.struct(F.lit("b").alias("name"), cut.alias("start"), F.length("text").alias("end")))
    got = Counter()
    for r in count_field_tokens(documents, definition, fields, "start").collect():
        got[r.doc_id] += r.n_tokens
    tokenizer = Tokenizer.from_str(definition)
    assert +got == +Counter({i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts) if t})
