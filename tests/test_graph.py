"""Connected components, and the identity clusters and responses that rest on exact rules."""

import random

import pytest

from repopulse.operators import graph, identity
from repopulse.plans import maintenance
from repopulse.sources.releases import parse_responses


def _components(spark, edges):
    rows = graph.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


@pytest.mark.parametrize("hot_share", [graph.HOT_SHARE, 1e9])
def test_chains_stars_and_rings(spark, monkeypatch, hot_share):
    monkeypatch.setattr(graph, "HOT_SHARE", hot_share)
    numbers = list(range(300))
    random.Random(1).shuffle(numbers)
    chain = list(zip(numbers, numbers[1:]))
    star = [(1999, i) for i in range(1000, 1999)]
    found = _components(spark, [*chain, *star, (5000, 5001), (5001, 5002), (5002, 5000), (7, 7), (8000, 8000), (9000, None)])
    assert found == {**{i: 0 for i in range(300)}, **{i: 1000 for i in range(1000, 2000)}, **{i: 5000 for i in (5000, 5001, 5002)}}
    assert _components(spark, []) == {}


def test_identities_chain_over_hundreds_of_hops(spark):
    # Made-up identities: each shares its name with the next or its email with the one before.
    rows = [(f"{i:03}", f"name {i // 2}", f"mail{(i + 1) // 2}@x.example") for i in range(300)]
    rows += [("x1", None, "É@x.example"), ("x2", None, "é@x.example")]
    found = {r.id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(spark.createDataFrame(rows, "id string, name string, email string")).collect()}
    assert found == {**{f"{i:03}": ("000", 300) for i in range(300)}, "x1": ("x1", 1), "x2": ("x2", 1)}


def test_response_bodies_must_be_one_document(spark):
    good = '{"data": {"repository": {"releases": {"nodes": []}}}'
    bodies = [good + "}", good + ', "x": 1, "x": 2}', good + "} trailing", good + '}, {"a": 1}', "", good + ', "errors": ["boom"]}',
              good + ', "errors": [{"message": "first"}]}', good + ', "errors": []}', None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "n int, status int, body string")
    errors = {r.n: r.error for r in parse_responses(rows).collect()}
    assert [n for n, e in errors.items() if e is None] == [0, 1, 7]
    assert errors[5] == "boom" and errors[6] == "first"


def test_two_inputs_keep_their_own_results(spark, sf001, data_root):
    first = maintenance.dedupe_stars(spark, sf001)
    rows = first.count()
    maintenance.dedupe_stars(spark, f"{data_root}/odd").count()
    assert first.count() == rows
    merged = [maintenance.merge_issue_fetches(spark, sf001) for _ in range(2)]
    assert merged[0].count() == merged[1].count()
