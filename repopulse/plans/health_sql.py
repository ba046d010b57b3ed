"""The project-health queries in plain SQL (DuckDB dialect), for tests."""

from repopulse.plans.metrics_sql import WEEK_SPINE

BUS_FACTOR_BY_REPO_SQL = """
WITH a AS (SELECT repo, raw_author, count(DISTINCT sha) AS n FROM commits
           WHERE author_date >= TIMESTAMPTZ '2022-03-16 00:00:00+00' AND raw_author IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, sum(n) OVER (PARTITION BY repo ORDER BY n DESC, raw_author) AS upto, sum(n) OVER (PARTITION BY repo) AS total FROM a)
SELECT repo, any_value(total)::BIGINT AS commits, count(*) AS authors, 1 + count(*) FILTER (2 * upto < total) AS bus_factor FROM r GROUP BY repo
"""

CONTRIBUTOR_OVERLAP_BY_REPO_SQL = """
WITH a AS (SELECT DISTINCT strftime(author_date AT TIME ZONE 'UTC', '%Y-%m') AS period, repo, raw_author FROM commits
           WHERE author_date >= TIMESTAMPTZ '2022-03-16 00:00:00+00')
SELECT x.period, x.repo AS repo_a, y.repo AS repo_b, count(*) AS shared
FROM a x JOIN a y ON x.period = y.period AND x.raw_author = y.raw_author AND x.repo < y.repo GROUP BY ALL
"""

ISSUE_BACKLOG_BY_LABEL_SQL = f"""
WITH {WEEK_SPINE},
     i AS (SELECT id, repo, strftime(created_at AT TIME ZONE 'UTC', '%Y-W%W') AS c, strftime(closed_at AT TIME ZONE 'UTC', '%Y-W%W') AS x
           FROM (SELECT DISTINCT ON (id) * FROM issues ORDER BY id, updated_at DESC) WHERE type = 'issue'),
     e AS (SELECT issue_id, label, event, created_at, id, strftime(created_at AT TIME ZONE 'UTC', '%Y-W%W') AS p
           FROM issue_events WHERE event IN ('labeled', 'unlabeled') AND label IS NOT NULL),
     carried AS (SELECT s.period, e.issue_id, e.label FROM spine s JOIN e ON e.p <= s.period
                 GROUP BY ALL HAVING arg_max(e.event, (e.created_at, e.id)) = 'labeled'),
     n AS (SELECT i.repo, period, label, count(*) FILTER (c <= period AND (x IS NULL OR period < x)) AS o, count(*) FILTER (x <= period) AS d
           FROM carried JOIN i ON i.id = issue_id GROUP BY ALL)
SELECT l.repo, s.period, l.label, coalesce(o, 0) AS open_total, coalesce(d, 0) AS closed_total
FROM (SELECT DISTINCT repo, label FROM n) l CROSS JOIN spine s LEFT JOIN n ON n.repo = l.repo AND n.label = l.label AND n.period = s.period
"""

REOPEN_RATE_MONTHLY_SQL = """
WITH e AS (SELECT DISTINCT 'issues' AS source, id, repo, issue_id AS item, event, created_at FROM issue_events
           UNION ALL SELECT DISTINCT 'pull_requests', id, repo, pull_request_id, event, created_at FROM pull_request_events),
     n AS (SELECT *, lead(event) OVER w AS next, lead(created_at) OVER w AS next_at FROM e WHERE event IN ('closed', 'reopened')
           WINDOW w AS (PARTITION BY source, item ORDER BY created_at, id))
SELECT source, repo, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*) AS closings, count(*) FILTER (next = 'reopened') AS reopened,
       avg(epoch(next_at) - epoch(created_at)) FILTER (next = 'reopened') / 3600 AS mean_hours
FROM n WHERE event = 'closed' GROUP BY ALL
"""

RELEASE_ADOPTION_WEEKLY_SQL = """
WITH a AS (SELECT * FROM assets WHERE asset_name NOT ILIKE '%sha256sums%'),
     s AS (SELECT repo, release_name, coalesce((SELECT min(published_at) FROM releases r WHERE r.repo = a.repo AND r.name = a.release_name), min(fetched_at)) AS started_at
           FROM a GROUP BY repo, release_name),
     p AS (SELECT repo, release_name, floor((epoch(fetched_at) - epoch(started_at)) / 604800)::INTEGER AS week, started_at, asset_name, max(download_count) AS peak
           FROM a JOIN s USING (repo, release_name) WHERE fetched_at >= started_at GROUP BY ALL)
SELECT repo, release_name, week, started_at, sum(peak)::BIGINT AS downloads FROM p GROUP BY ALL
"""

RELEASE_ACTIVITY_SQL = """
WITH r AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM releases ORDER BY id, fetched_at DESC) WHERE published_at IS NOT NULL),
     s AS (SELECT id, repo, name, published_at, lag(published_at) OVER (PARTITION BY repo ORDER BY published_at, id) AS prev FROM r),
     c AS (SELECT s.id, count(DISTINCT sha) AS commits, count(DISTINCT raw_author) AS committers FROM s JOIN commits c
           ON c.repo = s.repo AND author_date <= published_at AND (prev IS NULL OR author_date > prev) GROUP BY s.id),
     f AS (SELECT s.id, count(*) AS n FROM s JOIN (SELECT repo, raw_author, min(author_date) AS t FROM commits WHERE raw_author IS NOT NULL GROUP BY ALL) a
           ON a.repo = s.repo AND t <= published_at AND (prev IS NULL OR t > prev) GROUP BY s.id),
     m AS (SELECT s.id, count(*) AS n FROM s JOIN (SELECT DISTINCT ON (id) * FROM pull_requests ORDER BY id, updated_at DESC) p
           ON p.repo = s.repo AND merged_at <= published_at AND (prev IS NULL OR merged_at > prev) GROUP BY s.id),
     i AS (SELECT s.id, count(*) AS n FROM s JOIN (SELECT DISTINCT ON (id) * FROM issues ORDER BY id, updated_at DESC) p
           ON p.repo = s.repo AND type = 'issue' AND closed_at <= published_at AND (prev IS NULL OR closed_at > prev) GROUP BY s.id)
SELECT s.id AS release_id, s.repo, s.name, s.published_at, coalesce(commits, 0), coalesce(committers, 0), coalesce(f.n, 0), coalesce(m.n, 0), coalesce(i.n, 0)
FROM s LEFT JOIN c ON c.id = s.id LEFT JOIN f ON f.id = s.id LEFT JOIN m ON m.id = s.id LEFT JOIN i ON i.id = s.id
"""
