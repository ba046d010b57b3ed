import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from repopulse.operators import identity, sketches
from repopulse.plans import insights, metrics


def test_approx_committers_within_bounds(spark, sf001):
    approx = {(r["repo"], r["period"]): r for r in insights.approx_committers_weekly(spark, sf001).collect()}
    exact = {(r["repo"], r["period"]): r for r in metrics.commit_activity_weekly(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = []
    for k, e in exact.items():
        a = approx[k]
        assert a["commits"] == e["commits"]
        if e["committers"] <= 20:
            assert a["committers_approx"] == e["committers"]
        rel = abs(a["committers_approx"] - e["committers"]) / max(e["committers"], 1)
        assert rel <= 0.15
        errors.append(rel)
    assert sum(1 for x in errors if x <= 0.05) >= 0.95 * len(errors)


def test_approx_stargazers_within_two_percent(spark, sf001):
    stars = spark.read.parquet(os.path.join(sf001, "stars.parquet"))
    exact = {r["repo"]: (r["rows"], r["n"]) for r in
             stars.groupBy("repo").agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("n")).collect()}
    for r in insights.approx_stargazers_by_repo(spark, sf001).collect():
        rows, n = exact[r["repo"]]
        assert r["rows"] == rows
        assert abs(r["stargazers_approx"] - n) <= 0.02 * n


def test_approx_quantiles_rank_error(spark, sf001):
    exact = {(r["repo"], r["period"]): r for r in insights.merge_time_quantiles_monthly(spark, sf001).collect()}
    hours = {}
    prs = metrics.merged_pull_requests(spark, sf001).withColumn(
        "period", F.date_format("created_at", "yyyy-MM")).collect()
    for r in prs:
        hours.setdefault((r["repo"], r["period"]), []).append(r["hours_to_merge"])
    for r in insights.approx_merge_time_quantiles_monthly(spark, sf001).collect():
        k = (r["repo"], r["period"])
        values = sorted(hours[k])
        n = len(values)
        assert r["merged"] == exact[k]["merged"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            lo = sum(1 for v in values if v < r[col]) + 1
            hi = sum(1 for v in values if v <= r[col])
            assert lo - tol <= target <= hi + tol
            assert values[0] <= r[col] <= values[-1]
            assert exact[k][col] == values[target - 1]


def test_heavy_hitters_bounds(spark, sf001):
    commits = metrics.commits_since(spark, sf001).where(F.col("author_id").isNotNull()).dropDuplicates(["repo", "sha"])
    counts = {r["author_id"]: r["count"] for r in commits.groupBy("author_id").count().collect()}
    total = sum(counts.values())
    got = {r["author_id"]: r["commits_approx"] for r in insights.approx_top_committers(spark, sf001).collect()}
    assert len(got) <= 20
    for author, c in counts.items():
        if c >= 0.01 * total:
            assert author in got
    for author, est in got.items():
        assert counts[author] <= est <= counts[author] + 0.001 * total


def test_heavy_hitters_need_no_single_task(spark):
    items = spark.range(0, 1000, 1, 4).select(F.concat(F.lit("i"), F.floor(F.sqrt("id"))).alias("item"))  # i0 once, i1 three times, ...
    found = sketches.heavy_hitters(items, "item", top=3)
    assert [tuple(r) for r in found.collect()] == [("i30", 61.0), ("i29", 59.0), ("i28", 57.0)]
    assert "Window" not in found._jdf.queryExecution().toString()
    assert sketches.heavy_hitters(items.limit(0), "item").count() == 0


def _union_find_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for i, name, email in rows:
        if name:
            by_attr.setdefault(("n", name), []).append(i)
        if email:
            by_attr.setdefault(("e", email.lower()), []).append(i)
    for ids in by_attr.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for i in parent:
        comp.setdefault(find(i), []).append(i)
    out = {}
    for members in comp.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_identity_clusters_equal_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        authors = spark.read.parquet(os.path.join(path, "raw_authors.parquet"))
        want = _union_find_clusters([tuple(r) for r in authors.select("id", "name", "email").collect()])
        got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in insights.identity_clusters(spark, path).collect()}
        assert got == want


def test_identity_chain_through_names_and_emails(spark):
    # Made-up identities: a-b share a name, b-c share an email (case differs), d is alone, e has a trailing space.
    rows = [("a", "Ann", "a@x.example"), ("b", "Ann", "B@Y.example"), ("c", "Cy", "b@y.example"),
            ("d", "Dee", ""), ("e", "Ann ", None), ("f", None, "f@z.example")]
    df = spark.createDataFrame(rows, "id string, name string, email string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.identity_clusters(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}


def test_exact_quantiles_equal_sorted_values(spark):
    # Made-up values: a busy group with many repeats, a null key, negative and very large ones, and one value alone.
    rng = random.Random(4)
    groups = {"busy": [round(rng.lognormvariate(3, 2), 1) for _ in range(3000)], None: [-5.5, -0.2, 0.0, 0.3, 0.3, 1e9], "one": [7.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k string, v double")
    for r in sketches.nearest_rank_quantiles(rows, "v", [0.01, 0.5, 0.9, 1.0], ["k"]).collect():
        values = sorted(groups.pop(r.k))
        assert tuple(r)[1:] == (len(values), *(values[math.ceil(q * len(values)) - 1] for q in (0.01, 0.5, 0.9, 1.0)))
    assert not groups


def test_aliases_of_a_common_name(spark):
    # Made-up identities: one name held by most of them, two of which belong to the organisation.
    rows = [(f"i{i}", "Sam", f"s{i}@{'quarry' if i < 2 else 'x'}.example") for i in range(200)] + [("n", None, "n@quarry.example"), ("o", "Other", None)]
    authors = spark.createDataFrame(rows, "id string, name string, email string")
    found = Counter(r.id for r in identity.author_aliases(authors, identity.match_emails(authors)).collect())
    assert found == {f"i{i}": 2 for i in range(200)}
    assert sorted(r.id for r in identity.org_identities(authors).collect()) == sorted(found)
