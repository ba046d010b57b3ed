"""Reports over two small made-up repositories, with values worked out by hand."""

import datetime as dt

import pytest

from repopulse.plans import metrics, reports
from repopulse.plans.window import ReportWindow
from repopulse.schemas import TABLES

#: Weeks 2024-W52 and W53, 2025-W00 (which has five days), W01 and W02.
WINDOW = ReportWindow("2024-12-23", "2025-01-19")
COMMITS = [("c1", "r", "a", "2024-12-24"), ("c2", "r", "a", "2024-12-30"), ("c3", "r", "b", "2024-12-31"), ("c4", "r", "b", "2025-01-02"),
           ("c5", "r", "a", "2025-01-14"), ("q1", "q", "a", "2025-01-02"), ("z1", "z", None, "2024-12-24"), ("z2", "z", None, "2024-12-30")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day, path = dt.datetime.fromisoformat, tmp_path_factory.mktemp("tables")
    fetched = day("2025-02-01")
    tables = {
        "commits": [{"sha": s, "repo": r, "raw_author": a, "author_date": day(d), "committer_date": day(d)} for s, r, a, d in COMMITS],
        "issues": [{"id": 1, "repo": "r", "type": "issue", "created_at": day("2024-12-25"), "updated_at": fetched},
                   {"id": 2, "repo": "r", "type": "issue", "created_at": day("2024-12-24"), "closed_at": day("2025-01-07"), "updated_at": fetched}],
        "pull_requests": [{"id": 1, "repo": "r", "created_at": day("2025-01-02"), "updated_at": fetched, "draft": False}],
        "users": [{"id": i, "type": "User"} for i in (1, 2)],
        "stars": [{"repo": r, "user_id": u, "starred_at": day(d)} for r, u, d in [("r", 1, "2024-12-24"), ("r", 2, "2025-01-07"), ("q", 1, "2025-01-02")]],
        "assets": [{"repo": "r", "release_name": "v1", "asset_name": "app.zip", "download_count": 15, "fetched_at": day("2025-01-07")}],
    }
    for name, rows in tables.items():
        known = TABLES[name].fieldNames()
        assert all(field in known for row in rows for field in row), (name, known)
        spark.createDataFrame([tuple(row.get(f) for f in known) for row in rows], TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_recurrent_authors_were_there_the_week_before(spark, folder):
    found = metrics.recurrent_committers_weekly(spark, folder, WINDOW).collect()
    assert sorted(map(tuple, found)) == [("r", "2024-W53", 1), ("r", "2025-W00", 1)]  # a, then b; in q, a is new


def test_latest_row_of_each_repository(spark, folder):
    rows = {r.repo: r for r in reports.latest_weekly_report_row(spark, folder, WINDOW).collect()}
    assert set(rows) == {"r", "q"}  # z has no stars, so no rows
    r, q = rows["r"], rows["q"]
    assert (r.period, r.commits, r.stars_new, r.stars_total, r.issues_open_total, r.issues_closed_total, r.pr_open_total, r.downloads_total) == ("2025-W01", 0, 1, 2, 1, 1, 1, 15)
    assert (q.period, q.commits, q.committers, q.committers_new, q.stars_total, q.downloads_total) == ("2025-W00", 1, 1, 1, 1, 0)


def test_headline_figures_of_each_repository(spark, folder):
    rows = {r.repo: r.asDict() for r in reports.summary_by_repo(spark, folder, WINDOW).collect()}
    assert rows == {  # b came in a week without stars, which has no row
        "r": {"repo": "r", "stars": 2, "downloads": 15, "pr_open": 1, "issues_open": 1, "committers": 1, "committers_recurrent": 0},
        "q": {"repo": "q", "stars": 1, "downloads": 0, "pr_open": 0, "issues_open": 0, "committers": 1, "committers_recurrent": 0}}


def test_weeks_and_months_in_one_table(spark, folder):
    rows = reports.report_all_grains(spark, folder, WINDOW).select("grain", "period", "commits", "committers", "committers_recurrent", "stars_new").collect()
    assert sorted(map(tuple, rows)) == [
        ("monthly", "2024-12", 5, 2, 0, 1), ("monthly", "2025-01", 3, 2, 2, 2),
        ("weekly", "2024-W52", 2, 1, 0, 1), ("weekly", "2025-W00", 2, 2, 2, 1), ("weekly", "2025-W01", 0, 0, 0, 1)]
