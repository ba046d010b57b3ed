"""Source mixing against targets worked out step by step, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from repopulse.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string, copies int"


def expected_targets(sizes, weights, most):
    """Fill by weight, cap what is above, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"b": [3] * 400 + [2000], "a": [10], "é": [1] * 60, None: [5] * 200, "": [0, 0], "z": [7] * 90}
    rows = [(s, "w\t" * n + "\n" if n else None) for s, all_of in sizes.items() for n in all_of]
    return spark.createDataFrame([(i, s, t, "kept", 9) for i, (s, t) in enumerate(rows)], SCHEMA)


def test_targets_and_copies(spark, docs):
    counted = mixing.count_copies(docs, ["doc_id"]).collect()
    sizes, taken, target = {}, {}, {}
    for r in counted:
        assert r.size == len((r.text or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(counted) == docs.count() and {r.source: r.source_size for r in counted} == sizes
    want = expected_targets(sizes, mixing.WEIGHTS, mixing.MOST_REPEATS)
    assert target == pytest.approx(want)
    for s in sizes:
        longest = max(r.size for r in counted if r.source == s)
        assert abs(taken[s] - want[s]) <= max(longest, 0.05 * want[s]), s
    again = {r.doc_id: r.copies for r in mixing.count_copies(docs.repartition(5), ["doc_id"]).collect()}
    assert again == {r.doc_id: r.copies for r in counted}


def test_the_mix_holds_each_copy_once(spark, docs):
    copies = {r.doc_id: r.copies for r in mixing.count_copies(docs, ["doc_id"]).collect()}
    mixed = mixing.mix(docs, ["doc_id"])
    assert mixed.columns == [*docs.columns, "copy"]
    assert {(r.doc_id, r.n, r.top) for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("top")).collect()} == \
        {(i, n, n) for i, n in copies.items() if n}
    assert mixed.where("target = 'kept' and copies = 9").count() == mixed.count()


def test_odd_tables(spark, docs, monkeypatch):
    assert mixing.count_copies(docs.limit(0), ["doc_id"]).count() == 0
    wordless = spark.createDataFrame([(1, "a", None, None, None), (1, "a", " ", None, None), (None, None, "", None, None)], SCHEMA)
    assert [(r.target, r.copies) for r in mixing.count_copies(wordless, ["doc_id"]).collect()] == [(0.0, 0)] * 3
    before = {(r.doc_id, r.copies) for r in mixing.count_copies(docs, ["doc_id"]).collect()}
    monkeypatch.setattr(mixing, "MOST_SOURCES_BROADCAST", 0)
    assert {(r.doc_id, r.copies) for r in mixing.count_copies(docs, ["doc_id"]).collect()} == before
