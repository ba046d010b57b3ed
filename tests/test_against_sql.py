"""Each job against its plain-SQL statement (DuckDB) over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from repopulse.plans import health, health_sql, insights, maintenance, metrics, metrics_sql, people, people_sql, pulls, pulls_sql
from repopulse.streaming import jobs

CASES = {}
for _name in ["commits_since", "assign_period_weekly", "assign_period_monthly", "commit_activity_weekly",
              "commit_activity_monthly", "first_seen_committers", "new_committers_weekly", "actor_periods_weekly",
              "only_issues", "non_draft_prs", "issues_new_weekly",
              "issues_closed_weekly", "issue_backlog_weekly", "issue_backlog_monthly", "pr_new_weekly",
              "pr_closed_weekly", "pr_backlog_weekly", "time_to_merge_weekly", "merged_pull_requests",
              "issue_time_to_close_monthly", "exclude_checksum_assets", "user_stars", "stars_new_weekly",
              "star_running_total_weekly", "counter_peaks_weekly", "downloads_total_weekly",
              "downloads_by_release_weekly", "download_increments_daily"]:
    CASES[_name] = (getattr(metrics, _name), getattr(metrics_sql, f"{_name.upper()}_SQL"))
for _name in ["match_emails", "author_aliases", "org_commit_share_weekly", "top_committers_by_repo",
              "committer_cohort_retention_monthly", "committer_streaks", "merge_time_quantiles_monthly"]:
    CASES[_name] = (getattr(insights, _name), getattr(metrics_sql, f"{_name.upper()}_SQL"))
for _name in ["merge_issue_fetches", "merge_pull_request_fetches", "dedupe_commits", "dedupe_stars",
              "quarantine_invalid_lifecycles"]:
    CASES[_name] = (getattr(maintenance, _name), getattr(metrics_sql, f"{_name.upper()}_SQL"))
for _name in ["bus_factor_by_repo", "contributor_overlap_by_repo", "issue_backlog_by_label", "reopen_rate_monthly",
              "release_adoption_weekly", "release_activity"]:
    CASES[_name] = (getattr(health, _name), getattr(health_sql, f"{_name.upper()}_SQL"))

for _name in ["merge_survival_monthly", "pull_requests_open_at_release", "first_response_monthly"]:
    CASES[_name] = (getattr(pulls, _name), getattr(pulls_sql, f"{_name.upper()}_SQL"))
for _name in ["similar_identities", "fork_overlap", "commit_sessions", "refetch_worklist"]:
    CASES[_name] = (getattr(people, _name), getattr(people_sql, f"{_name.upper()}_SQL"))
CASES["stream_stale_issues"] = (jobs.stream_stale_issues, pulls_sql.STALE_ISSUES_SQL)

TABLES = ["commits", "issues", "pull_requests", "stars", "users", "assets", "raw_authors", "releases", "issue_events",
          "pull_request_events"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, tables_dir, con, name):
    job, sql = CASES[name]
    got = _rows(job(spark, tables_dir).collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
