"""Runs of repeated words against a search of every period and place."""

from __future__ import annotations

import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from samebytes.llm.periods import all_runs, periodic_runs


def plain(words, least=6, periods=4):
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, periods * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def runs_of(texts, **limits):
    sizes = [len(t) for t in texts]
    runs = all_runs(np.array([w for t in texts for w in t], np.int64), np.repeat(np.arange(len(texts)), sizes), *(limits or {"least": 6, "periods": 4}).values())
    return [tuple(r) for r in runs.tolist()]


def shifted(texts, *limits):
    out, at = [], 0
    for t in texts:
        out += [(a + at, b + at, q) for a, b, q in plain(t, *limits)]
        at += len(t)
    return out


pieces = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=3))
def test_runs_equal_the_plain_search(made):
    texts = [[w for piece, times in text for w in piece * times] for text in made]
    assert runs_of(texts) == shifted(texts)
    assert runs_of(texts, least=3, periods=3) == shifted(texts, 3, 3)


def test_long_texts_take_little_time():
    pick = random.Random(5)
    noise = [pick.randrange(2) for _ in range(30_000)]
    began = time.monotonic()
    assert runs_of([[7] * 200_000]) == [(0, 200_000, 1)]
    assert (0, 120_000, 30_000) in runs_of([noise * 4])
    assert time.monotonic() - began < 60


def test_documents(spark):
    """Made-up texts, one with a run inside a run, and odd rows."""
    texts = ["So it goes.", "ha ha ha ha ha\tha  end", "a b " * 3 + "a", "x " + "a a a a a a b " * 4 + "y", None, "", " \n", "A a " * 4, "é " * 6]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[1]])], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(frame.repartition(2)).collect()}
    runs = {i: [tuple(run) for run in r.runs] for i, r in got.items()}
    inner = [(1 + 7 * n, 6, 1) for n in range(4)]
    assert runs == {0: [], 1: [(0, 6, 1)], 2: [], 3: [inner[0], (1, 28, 7), *inner[1:]], 4: [], 5: [], 6: [], 7: [(0, 8, 2)],
                    8: [(0, 6, 1)], 9: [(0, 6, 1)]}
    assert [got[i].collapsed for i in range(10)] == ["So it goes.", "ha end", "a b a b a b a", "x a b y", "", "", "", "A a", "é", "ha end"]
    assert periodic_runs(frame.where("false")).count() == 0
