"""User-defined ordered folds against a sequential fold in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from clickflow.operators.folds import Fold, fold_in_order, fold_per_key


def longest_run_fold() -> Fold:
    """Count, first and last value, and the longest run of equal consecutive
    values; the merge joins two consecutive stretches. Built inside a function
    so Spark's Python workers receive the callbacks by value."""
    empty = {"n": 0, "first_v": None, "last_v": None, "head_run": 0, "tail_run": 0, "best": 0}

    def merge(a, b):
        if a["n"] == 0:
            return dict(b)
        if b["n"] == 0:
            return dict(a)
        joined = a["last_v"] == b["first_v"]
        return {
            "n": a["n"] + b["n"], "first_v": a["first_v"], "last_v": b["last_v"],
            "head_run": a["n"] + b["head_run"] if joined and a["head_run"] == a["n"] else a["head_run"],
            "tail_run": b["n"] + a["tail_run"] if joined and b["tail_run"] == b["n"] else b["tail_run"],
            "best": max(a["best"], b["best"], a["tail_run"] + b["head_run"] if joined else 0),
        }

    def scan(state, values):
        for v in values:
            state = merge(state, {"n": 1, "first_v": v, "last_v": v, "head_run": 1,
                                  "tail_run": 1, "best": 1})
        return state

    return Fold(
        state_schema="n long, first_v long, last_v long, head_run long, tail_run long, best long",
        initial=lambda: dict(empty),
        aggregate=lambda state, rows: scan(state, [int(v) for v in rows["v"]]),
        merge=merge,
    )


def test_fold_matches_a_sequential_fold(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(2000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 9)}"
        rows.append((key, base + dt.timedelta(milliseconds=rng.randint(0, 300_000)), i,
                     rng.randint(0, 2)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, v long")
    fold = longest_run_fold()
    got = {r.k: r.asDict() for r in fold_per_key(df, ["k"], ["ts", "seq"], fold,
                                                  slice_seconds=9).collect()}
    for key in {r[0] for r in rows}:
        ordered = [r[3] for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))]
        want = fold.aggregate(fold.initial(), {"v": ordered})
        assert {f: got[key][f] for f in want} == want, key


def test_any_step_folds_rows_in_order(spark):
    rows = [(i % 3, i, 2**60 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, seq long, v long").repartition(7)
    got = fold_in_order(df, ["k"], ["seq"], lambda key: (key[0],),
                        lambda key, row, value: ((3 * value[0] + row["v"]) % (2**62 - 1),), "total long")
    want = {0: 0, 1: 1, 2: 2}
    for k, _, v in rows:
        want[k] = (3 * want[k] + v) % (2**62 - 1)
    assert {r.k: r.total for r in got.collect()} == want
