"""Single-metric and insight queries stated in plain SQL (DuckDB dialect), for tests.

Each statement runs over views named after the tables and states, from the
metric's definition, what the Spark job of the same name returns. Parameters
are the project's reporting window (spine 2022-03-16 to 2026-12-28, commits
from 2022-03-16).
"""

_W = "'%Y-W%W'"
_M = "'%Y-%m'"
_CUTOFF = "TIMESTAMPTZ '2022-03-16 00:00:00+00'"


def _lbl(col: str, fmt: str = _W) -> str:
    return f"strftime({col} AT TIME ZONE 'UTC', {fmt})"


_SPINE = (
    "spine AS (SELECT period, CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS frame FROM "
    "(SELECT DISTINCT strftime(d, {fmt}) AS period FROM "
    "(SELECT unnest(generate_series(TIMESTAMP '2022-03-16', TIMESTAMP '2026-12-28', INTERVAL 1 DAY)) AS d)))"
)
WEEK_SPINE = _SPINE.format(fmt=_W)
MONTH_SPINE = _SPINE.format(fmt=_M)

_SINCE = f"(SELECT repo, sha, raw_author AS author_id, author_date FROM commits WHERE author_date >= {_CUTOFF})"
_ISSUES_NOW = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM issues) "
    "WHERE rn = 1 AND type = 'issue')"
)
_PRS_NOW = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn "
    "FROM pull_requests) WHERE rn = 1)"
)
_ASSETS_KEPT = "(SELECT * FROM assets WHERE asset_name NOT ILIKE '%sha256sums%')"

COMMITS_SINCE_SQL = f"SELECT * FROM {_SINCE}"

ASSIGN_PERIOD_WEEKLY_SQL = f"SELECT repo, sha, author_date, {_lbl('author_date')} AS period FROM commits"
ASSIGN_PERIOD_MONTHLY_SQL = f"SELECT repo, sha, author_date, {_lbl('author_date', _M)} AS period FROM commits"


def _commit_activity(fmt: str) -> str:
    return (
        f"SELECT repo, {_lbl('author_date', fmt)} AS period, count(DISTINCT sha) AS commits, "
        f"count(DISTINCT author_id) AS committers FROM {_SINCE} GROUP BY 1, 2"
    )


COMMIT_ACTIVITY_WEEKLY_SQL = _commit_activity(_W)
COMMIT_ACTIVITY_MONTHLY_SQL = _commit_activity(_M)

FIRST_SEEN_COMMITTERS_SQL = (
    f"SELECT repo, author_id, min({_lbl('author_date')}) AS period FROM {_SINCE} GROUP BY repo, author_id"
)

NEW_COMMITTERS_WEEKLY_SQL = (
    f"SELECT repo, period, count(*) AS new FROM ({FIRST_SEEN_COMMITTERS_SQL}) GROUP BY repo, period"
)

ACTOR_PERIODS_WEEKLY_SQL = (
    f"WITH {WEEK_SPINE}, c AS (SELECT repo, author_id, {_lbl('author_date')} AS period FROM {_SINCE}), "
    "repos AS (SELECT DISTINCT repo FROM c), "
    "active AS (SELECT DISTINCT repo, period, author_id FROM c) "
    "SELECT r.repo, s.period, s.frame, a.author_id FROM repos r CROSS JOIN spine s "
    "LEFT JOIN active a ON a.repo = r.repo AND a.period = s.period"
)

ONLY_ISSUES_SQL = "SELECT * FROM issues WHERE type = 'issue'"
NON_DRAFT_PRS_SQL = "SELECT * FROM pull_requests WHERE draft = false"

ISSUES_NEW_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('created_at')} AS period, count(DISTINCT id) AS n FROM {_ISSUES_NOW} GROUP BY 1, 2"
)
ISSUES_CLOSED_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('closed_at')} AS period, count(DISTINCT id) AS n FROM {_ISSUES_NOW} "
    "WHERE closed_at IS NOT NULL GROUP BY 1, 2"
)


def _backlog(items: str, spine: str, fmt: str) -> str:
    return (
        f"WITH {spine}, i AS (SELECT repo, {_lbl('created_at', fmt)} AS c, {_lbl('closed_at', fmt)} AS x "
        f"FROM {items}), repos AS (SELECT DISTINCT repo FROM i) "
        "SELECT r.repo, s.period, "
        "CAST(count(CASE WHEN i.c <= s.period AND (i.x IS NULL OR s.period < i.x) THEN 1 END) AS BIGINT) AS open_total, "
        "CAST(count(CASE WHEN i.x IS NOT NULL AND i.x <= s.period THEN 1 END) AS BIGINT) AS closed_total "
        "FROM repos r CROSS JOIN spine s LEFT JOIN i ON i.repo = r.repo GROUP BY r.repo, s.period"
    )


ISSUE_BACKLOG_WEEKLY_SQL = _backlog(_ISSUES_NOW, WEEK_SPINE, _W)
ISSUE_BACKLOG_MONTHLY_SQL = _backlog(_ISSUES_NOW, MONTH_SPINE, _M)
PR_BACKLOG_WEEKLY_SQL = _backlog(_PRS_NOW, WEEK_SPINE, _W)

PR_NEW_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('created_at')} AS period, count(DISTINCT id) AS n FROM {_PRS_NOW} "
    "WHERE draft = false GROUP BY 1, 2"
)
PR_CLOSED_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('closed_at')} AS period, count(DISTINCT id) AS n FROM {_PRS_NOW} "
    "WHERE closed_at IS NOT NULL GROUP BY 1, 2"
)
TIME_TO_MERGE_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('created_at')} AS period, count(DISTINCT id) AS merged, "
    f"avg(epoch(merged_at) - epoch(created_at)) / 3600.0 AS mean_hours FROM {_PRS_NOW} "
    "WHERE merged_at IS NOT NULL GROUP BY 1, 2"
)
MERGED_PULL_REQUESTS_SQL = (
    "SELECT id, repo, created_at, merged_at, (epoch(merged_at) - epoch(created_at)) / 3600.0 AS hours_to_merge "
    f"FROM {_PRS_NOW} WHERE merged_at IS NOT NULL"
)
ISSUE_TIME_TO_CLOSE_MONTHLY_SQL = (
    f"SELECT repo, {_lbl('created_at', _M)} AS period, count(DISTINCT id) AS closed, "
    f"avg(epoch(closed_at) - epoch(created_at)) / 3600.0 AS mean_hours FROM {_ISSUES_NOW} "
    "WHERE closed_at IS NOT NULL AND closed_at >= created_at GROUP BY 1, 2"
)

EXCLUDE_CHECKSUM_ASSETS_SQL = f"SELECT * FROM {_ASSETS_KEPT}"
USER_STARS_SQL = "SELECT * FROM stars WHERE user_id IN (SELECT id FROM users WHERE type = 'User')"
STARS_NEW_WEEKLY_SQL = (
    f"WITH {WEEK_SPINE} SELECT repo, {_lbl('starred_at')} AS period, count(DISTINCT user_id) AS n "
    f"FROM ({USER_STARS_SQL}) WHERE {_lbl('starred_at')} IN (SELECT period FROM spine) GROUP BY 1, 2"
)
STAR_RUNNING_TOTAL_WEEKLY_SQL = (
    f"WITH n AS ({STARS_NEW_WEEKLY_SQL}) SELECT a.repo, a.period, a.n AS stars_new, "
    "CAST((SELECT sum(b.n) FROM n b WHERE b.repo = a.repo AND b.period <= a.period) AS BIGINT) AS stars_total FROM n a"
)
COUNTER_PEAKS_WEEKLY_SQL = (
    f"SELECT repo, {_lbl('fetched_at')} AS period, asset_name, max(download_count) AS peak "
    f"FROM {_ASSETS_KEPT} GROUP BY 1, 2, 3"
)
DOWNLOADS_TOTAL_WEEKLY_SQL = (
    f"SELECT repo, period, CAST(sum(peak) AS BIGINT) AS total FROM ({COUNTER_PEAKS_WEEKLY_SQL}) GROUP BY 1, 2"
)
DOWNLOADS_BY_RELEASE_WEEKLY_SQL = (
    "SELECT repo, release_name, period, CAST(sum(peak) AS BIGINT) AS total FROM "
    f"(SELECT repo, release_name, asset_name, {_lbl('fetched_at')} AS period, max(download_count) AS peak "
    f"FROM {_ASSETS_KEPT} GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3"
)
DOWNLOAD_INCREMENTS_DAILY_SQL = (
    "WITH d AS (SELECT repo, release_name, asset_name, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, "
    f"max(download_count) AS level FROM {_ASSETS_KEPT} GROUP BY 1, 2, 3, 4) "
    "SELECT a.repo, a.release_name, a.asset_name, a.day, a.level, "
    "CASE WHEN p.level IS NULL THEN NULL WHEN a.level - p.level < 0 THEN a.level ELSE a.level - p.level END "
    "AS increase FROM d a LEFT JOIN d p ON p.repo = a.repo AND p.release_name = a.release_name "
    "AND p.asset_name = a.asset_name AND p.day = (SELECT max(q.day) FROM d q WHERE q.repo = a.repo "
    "AND q.release_name = a.release_name AND q.asset_name = a.asset_name AND q.day < a.day)"
)

MATCH_EMAILS_SQL = (
    "SELECT id, name, email FROM raw_authors WHERE email <> '' AND "
    "(email ILIKE '%quarrywork.example' OR email ILIKE '%quarry%')"
)
AUTHOR_ALIASES_SQL = f"SELECT a.id, a.name, a.email FROM ({MATCH_EMAILS_SQL}) m JOIN raw_authors a ON a.name = m.name"
ORG_COMMIT_SHARE_WEEKLY_SQL = (
    f"WITH {WEEK_SPINE}, org AS (SELECT DISTINCT id FROM ({AUTHOR_ALIASES_SQL})), "
    f"c AS (SELECT repo, sha, author_id, {_lbl('author_date')} AS period FROM {_SINCE}) "
    "SELECT repo, period, count(DISTINCT sha) AS commits, "
    "count(DISTINCT CASE WHEN author_id IN (SELECT id FROM org) THEN sha END) AS org_commits, "
    "count(DISTINCT CASE WHEN author_id IN (SELECT id FROM org) THEN author_id END) AS org_committers "
    "FROM c WHERE period IN (SELECT period FROM spine) GROUP BY repo, period"
)
TOP_COMMITTERS_BY_REPO_SQL = (
    "SELECT repo, author_id, commits, rank FROM (SELECT repo, author_id, commits, "
    "CAST(row_number() OVER (PARTITION BY repo ORDER BY commits DESC, author_id) AS INTEGER) AS rank FROM "
    f"(SELECT repo, author_id, count(DISTINCT sha) AS commits FROM {_SINCE} WHERE author_id IS NOT NULL "
    "GROUP BY 1, 2)) WHERE rank <= 10"
)
COMMITTER_COHORT_RETENTION_MONTHLY_SQL = (
    f"WITH a AS (SELECT DISTINCT repo, author_id, {_lbl('author_date', _M)} AS period FROM {_SINCE} "
    "WHERE author_id IS NOT NULL), "
    "c AS (SELECT repo, author_id, min(period) AS cohort FROM a GROUP BY 1, 2) "
    "SELECT a.repo, c.cohort, a.period, CAST((CAST(substr(a.period, 1, 4) AS INT) - CAST(substr(c.cohort, 1, 4) AS INT)) "
    "* 12 + CAST(substr(a.period, 6, 2) AS INT) - CAST(substr(c.cohort, 6, 2) AS INT) AS INTEGER) AS months_since, "
    "count(*) AS authors FROM a JOIN c USING (repo, author_id) GROUP BY 1, 2, 3"
)
COMMITTER_STREAKS_SQL = (
    f"WITH {WEEK_SPINE}, f AS (SELECT DISTINCT c.repo, c.author_id, s.frame, s.period FROM "
    f"(SELECT repo, author_id, {_lbl('author_date')} AS period FROM {_SINCE} WHERE author_id IS NOT NULL) c "
    "JOIN spine s ON s.period = c.period), "
    "g AS (SELECT *, frame - row_number() OVER (PARTITION BY repo, author_id ORDER BY frame) AS island FROM f), "
    "runs AS (SELECT repo, author_id, island, count(*) AS len, max(frame) AS end_frame, "
    "arg_max(period, frame) AS end_period FROM g GROUP BY 1, 2, 3) "
    "SELECT repo, author_id, CAST(sum(len) AS INTEGER) AS weeks_active, CAST(max(len) AS INTEGER) AS longest_streak, "
    "arg_max(end_period, len * 100000 + end_frame) AS streak_end FROM runs GROUP BY 1, 2"
)
MERGE_TIME_QUANTILES_MONTHLY_SQL = (
    f"WITH h AS (SELECT repo, {_lbl('created_at', _M)} AS period, "
    f"(epoch(merged_at) - epoch(created_at)) / 3600.0 AS h FROM {_PRS_NOW} WHERE merged_at IS NOT NULL), "
    "r AS (SELECT repo, period, h, count(*) OVER (PARTITION BY repo, period) AS n, "
    "count(*) OVER (PARTITION BY repo, period ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le "
    "FROM h) SELECT repo, period, CAST(max(n) AS BIGINT) AS merged, "
    "min(CASE WHEN le >= ceil(0.5 * n) THEN h END) AS p50_hours, "
    "min(CASE WHEN le >= ceil(0.9 * n) THEN h END) AS p90_hours FROM r GROUP BY 1, 2"
)
MERGE_ISSUE_FETCHES_SQL = f"SELECT * EXCLUDE (rn) FROM {_ISSUES_NOW.replace(' AND type = ' + chr(39) + 'issue' + chr(39), '')}"
MERGE_PULL_REQUEST_FETCHES_SQL = f"SELECT * EXCLUDE (rn) FROM {_PRS_NOW}"
DEDUPE_COMMITS_SQL = "SELECT DISTINCT sha, repo, author_date, committer_date, raw_author, raw_committer, message FROM commits"
DEDUPE_STARS_SQL = "SELECT DISTINCT repo, user_id, starred_at FROM stars"
QUARANTINE_INVALID_LIFECYCLES_SQL = (
    "SELECT 'issues' AS source, id, updated_at, 'closed_before_created' AS rule FROM issues WHERE closed_at < created_at "
    "UNION ALL SELECT 'pull_requests', id, updated_at, 'closed_before_created' FROM pull_requests "
    "WHERE closed_at < created_at "
    "UNION ALL SELECT 'pull_requests', id, updated_at, 'merged_not_closed' FROM pull_requests "
    "WHERE merged_at IS NOT NULL AND closed_at IS NULL"
)
