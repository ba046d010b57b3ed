"""A hand-sized project covering a week split at New Year, late and early items and odd flags.

Expected values were worked out by hand from the metric definitions.
"""

import datetime as dt

import pytest

from repopulse.plans.report import activity_report, report_summary
from repopulse.schemas import ASSETS, COMMITS, ISSUES, METRIC_NAMES, PULL_REQUESTS, STARS, USERS

START, AS_OF = "2024-12-23", "2025-01-19"
FETCHED = dt.datetime(2025, 2, 1)


def d(text):
    return dt.datetime.fromisoformat(text)


def _rows(schema, values):
    names = schema.fieldNames()
    return [tuple(v.get(n) for n in names) for v in values]


@pytest.fixture(scope="module")
def tables(spark):
    commits = [
        ("c0", "2024-12-20", "a"), ("c1", "2024-12-23", "a"), ("c2", "2024-12-24", "a"), ("c3", "2024-12-30", "a"),
        ("c4", "2024-12-31", "b"), ("c5", "2025-01-02", "b"), ("c6", "2025-01-03", None), ("c7", "2025-01-14", "a"),
    ]
    issues = [
        (1, "issue", "2024-11-01", None), (2, "issue", "2024-11-01", "2024-11-05"),
        (3, "issue", "2024-12-24", "2024-12-26"), (4, "issue", "2024-12-30", "2025-01-07"),
        (5, "pull", "2024-12-24", None), (6, "issue", "2025-01-14", "2025-01-02"),
    ]
    prs = [
        (1, "2024-12-23", "2024-12-23T12:00:00", "2024-12-23T12:00:00", False),
        (2, "2024-12-24", "2025-01-07", "2025-01-07", False),
        (3, "2024-12-30", None, None, True),
        (4, "2025-01-02", "2025-01-14", None, None),
    ]
    users = [(1, "User"), (2, "User"), (3, "User"), (4, "User"), (5, "Organization")]
    stars = [(1, "2024-12-01"), (2, "2024-12-23"), (3, "2025-01-02"), (4, "2025-01-14"), (5, "2024-12-30"),
             (9, "2025-01-07")]
    assets = [
        ("v1", "app.zip", 10, "2024-12-23"), ("v1", "app.zip", 15, "2024-12-27"), ("v2", "app.zip", 4, "2024-12-27"),
        ("v1", "app.deb", 3, "2024-12-23"), ("v1", "app_SHA256SUMS", 99, "2024-12-27"),
        ("v1", "app_sha256sums.sig", 50, "2024-12-27"), ("v1", "app.zip", 20, "2025-01-14"),
    ]
    t = {
        "commits": spark.createDataFrame(_rows(COMMITS, [
            {"sha": s, "repo": "r", "author_date": d(t), "committer_date": d(t), "raw_author": a, "message": "m"}
            for s, t, a in commits]), COMMITS),
        "issues": spark.createDataFrame(_rows(ISSUES, [
            {"id": i, "repo": "r", "type": ty, "created_at": d(c), "closed_at": d(x) if x else None,
             "updated_at": FETCHED, "state": "closed" if x else "open"} for i, ty, c, x in issues]), ISSUES),
        "pull_requests": spark.createDataFrame(_rows(PULL_REQUESTS, [
            {"id": i, "repo": "r", "created_at": d(c), "closed_at": d(x) if x else None,
             "merged_at": d(m) if m else None, "draft": dr, "updated_at": FETCHED} for i, c, x, m, dr in prs]),
            PULL_REQUESTS),
        "users": spark.createDataFrame(_rows(USERS, [{"id": i, "type": ty, "login": f"u{i}", "created_at": FETCHED}
                                                     for i, ty in users]), USERS),
        "stars": spark.createDataFrame(_rows(STARS, [{"user_id": u, "repo": "r", "starred_at": d(t)}
                                                     for u, t in stars]), STARS),
        "assets": spark.createDataFrame(_rows(ASSETS, [
            {"id": n, "repo": "r", "release_name": r, "asset_name": a, "download_count": c, "fetched_at": d(t)}
            for n, (r, a, c, t) in enumerate(assets)]), ASSETS),
    }
    return t


PERIODS = ["2024-W52", "2024-W53", "2025-W00", "2025-W01", "2025-W02", "2024-12", "2025-01"]
EXPECTED = {
    "commits": [2, 2, 2, 0, 1, 4, 3],
    "committers": [1, 2, 1, 0, 1, 2, 2],
    "committers_new": [1, 1, 1, 0, 0, 2, 1],
    "committers_recurrent": [0, 1, 1, 0, 0, 0, 2],
    "issues_new": [1, 1, 0, 0, 1, 2, 1],
    "issues_closed": [1, 0, 1, 1, 0, 1, 2],
    "issues_open_total": [1, 2, 2, 1, 1, 2, 1],
    "issues_closed_total": [2, 2, 3, 4, 4, 2, 4],
    "pr_new": [2, 0, 0, 0, 0, 2, 0],
    "pr_closed": [1, 0, 0, 1, 1, 1, 2],
    "pr_merged": [2, 0, 0, 0, 0, 2, 0],
    "pr_open_total": [1, 2, 3, 2, 1, 2, 1],
    "pr_closed_total": [1, 1, 1, 2, 3, 1, 3],
    "pr_time_to_merge_mean_hours": [174.0, 0, 0, 0, 0, 174.0, 0],
    "stars_new": [1, 0, 1, 0, 1, 2, 2],
    "stars_total": [1, 0, 2, 0, 3, 2, 4],
    "downloads_total": [18, 0, 0, 0, 20, 18, 20],
}


def _by_period(df):
    return {r["period"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("grain,columns", [("weekly", range(0, 5)), ("monthly", range(5, 7))])
def test_every_spine_period(tables, grain, columns):
    got = _by_period(activity_report(tables, grain, START, AS_OF, drop_starless=False))
    assert sorted(got) == [PERIODS[i] for i in columns]
    for metric in METRIC_NAMES:
        for i in columns:
            assert got[PERIODS[i]][metric] == pytest.approx(EXPECTED[metric][i]), (metric, PERIODS[i])


def test_starless_weeks_are_dropped(tables):
    got = _by_period(activity_report(tables, "weekly", START, AS_OF))
    assert sorted(got) == ["2024-W52", "2025-W00", "2025-W02"]
    assert got["2025-W00"]["committers_recurrent"] == 1


def test_summary(tables):
    s = report_summary(activity_report(tables, "weekly", START, AS_OF)).first().asDict()
    assert s == {"stars": 3, "downloads": 20, "pr_open": 1, "issues_open": 1, "committers": 2,
                 "committers_recurrent": 0}
    dense = report_summary(activity_report(tables, "weekly", START, AS_OF, drop_starless=False)).first()
    assert dense["committers"] == 3


def test_keyed_report_equals_report_of_each_repository(tables, spark):
    from pyspark.sql import functions as F
    other = {k: v.withColumn("repo", F.lit("s")) if "repo" in v.columns else v for k, v in tables.items()}
    for name in ("issues", "pull_requests"):
        other[name] = other[name].withColumn("id", F.col("id") + 1000)
    both = {k: tables[k].unionByName(other[k]) if "repo" in tables[k].columns else tables[k] for k in tables}
    keyed = activity_report(both, "weekly", START, AS_OF, keys=["repo"])
    single = activity_report(tables, "weekly", START, AS_OF)
    for repo in ("r", "s"):
        mine = sorted(tuple(r)[1:] for r in keyed.where(F.col("repo") == repo).collect())
        assert mine == sorted(tuple(r) for r in single.collect())


def test_empty_report_has_no_summary(tables, spark):
    empty = activity_report(tables, "weekly", START, AS_OF).limit(0)
    assert report_summary(empty).count() == 0
