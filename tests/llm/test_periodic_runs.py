"""Runs of repeated phrases against a search for every period, on made-up texts."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from repopulse.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, lang string"


def all_runs(words):
    """(start, length, smallest period) of every run, found by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


phrase = st.lists(st.integers(0, 2), min_size=1, max_size=9)
pieces = st.lists(st.tuples(phrase, st.integers(1, 12)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=4))
def test_runs_of_texts_side_by_side(texts):
    texts = [[w for p, times in text for w in p * times] for text in texts]
    words = np.array([w for t in texts for w in t], np.int32)
    found = periodic_runs.find_runs(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    starts = np.cumsum([0, *map(len, texts)])
    assert found.tolist() == [[s + at, length, p] for t, at in zip(texts, starts.tolist()) for s, length, p in all_runs(t)]


def test_collapsed_documents(spark):
    rng = random.Random(4)
    sea = "sea " * 7
    texts = [None, "", " \t", "a", "one two three", sea, f"x {sea}y\x0b\fx {sea}", "é é\x85 " * 6, "a b " * 30_000, "go on and " * 3,
             " ".join(f"w{i % 700}" for i in range(3000)), " ".join(rng.choice("ab") for _ in range(5000)), *["row\n" * 9] * 3]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = all_runs(words) if len(words) < 10_000 else [(0, 60_000, 2)]
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.collapsed == without_repeats(words, runs)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_digests_name_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c c y d d d d d d d"), (2, "plain words"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(found[1])[1:6] == (3, 9, 7, 1, 7000)
    assert tuple(found[2])[1:6] == tuple(found[None])[1:6] == (0, None, None, None, None)
