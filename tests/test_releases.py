"""Release-API responses: validation, flattening and the 100 x 100 cap.

Bodies below are made up for the test.
"""

import json

from pyspark.sql import functions as F

from repopulse.sources.releases import flatten_release_assets, parse_responses


def _body(releases, errors=None):
    doc = {"data": {"repository": {"releases": {"nodes": releases}}}}
    if errors is not None:
        doc["errors"] = errors
    return json.dumps(doc)


def _responses(spark, rows):
    return spark.createDataFrame([(f"o/r{i}", i, s, b) for i, (s, b) in enumerate(rows)],
                                 "repo string, n int, status int, body string")


def test_fixture_responses(spark):
    many = [{"name": f"v{i}", "releaseAssets": {"nodes": [{"name": "a", "downloadCount": i}]}} for i in range(101)]
    rows = [
        (200, _body([{"name": "v1", "releaseAssets": {"nodes": [{"name": "a", "downloadCount": 3}]}}])),
        (200, _body([{"name": "v2", "releaseAssets": {"nodes": []}}])),
        (200, _body([{"name": None, "releaseAssets": {"nodes": [{"name": "b"}]}}])),
        (200, _body(many)),
        (200, _body([{"name": "v1", "releaseAssets": {"nodes": [{"name": "a", "downloadCount": 1}]}}],
                    errors=[{"message": "first"}, {"message": "second"}])),
        (200, '{"data": {"repository": {"releases": {"nodes": [{"name": "v1"'),
        (502, "<html>bad gateway</html>"),
        (200, json.dumps({"data": None})),
        (403, json.dumps({"message": "API rate limit exceeded"})),
    ]
    parsed = parse_responses(_responses(spark, rows))
    errors = {r["n"]: r["error"] for r in parsed.collect()}
    assert [n for n, e in sorted(errors.items()) if e is None] == [0, 1, 2, 3]
    assert errors[4] == "first"
    assert all(errors[n] for n in (5, 6, 7, 8))
    flat = flatten_release_assets(parsed)
    by_n = {}
    for r in flat.collect():
        by_n.setdefault(r["n"], []).append((r["release_name"], r["asset_name"], r["download_count"]))
    assert by_n[0] == [("v1", "a", 3)]
    assert 1 not in by_n
    assert by_n[2] == [("", "b", 0)]
    assert len(by_n[3]) == 100 and by_n[3][0] == ("v0", "a", 0)
    assert set(by_n) == {0, 2, 3}
    assert flatten_release_assets(parsed, releases=None, assets=None).where(F.col("n") == 3).count() == 101


def test_asset_cap_per_release(spark):
    assets = [{"name": f"f{i}", "downloadCount": i} for i in range(150)]
    parsed = parse_responses(_responses(spark, [(200, _body([{"name": "v", "releaseAssets": {"nodes": assets}}]))]))
    got = [r["asset_name"] for r in flatten_release_assets(parsed).collect()]
    assert got == [f"f{i}" for i in range(100)]


def test_flattening_equals_a_plain_select(spark, data_root):
    import os
    part = spark.read.parquet(os.path.join(data_root, "sf0.01", "part.parquet"))
    nested = part.groupBy("p_brand").agg(F.collect_list(F.struct(
        F.col("p_name").alias("name"), F.col("p_size").cast("long").alias("downloadCount"))).alias("assets"))
    bodies = nested.select(
        F.col("p_brand").alias("repo"), F.lit(200).alias("status"),
        F.to_json(F.struct(F.struct(F.struct(F.struct(F.array(F.struct(
            F.col("p_brand").alias("name"), F.struct(F.col("assets").alias("nodes")).alias("releaseAssets")))
            .alias("nodes")).alias("releases")).alias("repository")).alias("data"))).alias("body"))
    flat = flatten_release_assets(parse_responses(bodies), releases=None, assets=None)
    got = sorted(tuple(r) for r in flat.select("release_name", "asset_name", "download_count").collect())
    want = sorted(tuple(r) for r in part.select("p_brand", "p_name", F.col("p_size").cast("long")).collect())
    assert got == want
