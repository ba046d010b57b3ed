"""The queries on pull requests and quiet issues in plain SQL (DuckDB dialect), for tests."""

_SURVIVAL = ", ".join(
    f"CASE WHEN epoch(TIMESTAMPTZ '2026-12-28 00:00:00+00') - epoch(any_value(first)) >= {n} * 86400 "
    f"THEN coalesce(product(1 - ended / at_risk) FILTER (ended > 0 AND age <= {n} * 86400), 1) END AS unmerged_{n}d" for n in (1, 7, 30, 90))

MERGE_SURVIVAL_MONTHLY_SQL = f"""
WITH p AS (SELECT DISTINCT ON (id) * FROM pull_requests ORDER BY id, updated_at DESC),
     i AS (SELECT repo, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS period, created_at,
                  coalesce(merged_at <= TIMESTAMPTZ '2026-12-28 00:00:00+00', false) AS merged,
                  greatest(0, epoch(CASE WHEN merged THEN merged_at ELSE TIMESTAMPTZ '2026-12-28 00:00:00+00' END) - epoch(created_at)) AS age
           FROM p WHERE created_at < TIMESTAMPTZ '2026-12-28 00:00:00+00'),
     a AS (SELECT repo, period, age, count(*) AS n, count(*) FILTER (merged) AS ended, min(created_at) AS oldest FROM i GROUP BY ALL),
     r AS (SELECT *, sum(n) OVER (PARTITION BY repo, period ORDER BY age DESC) AS at_risk, min(oldest) OVER (PARTITION BY repo, period) AS first FROM a)
SELECT repo, period, sum(n)::BIGINT AS opened, sum(ended)::BIGINT AS merged, {_SURVIVAL} FROM r GROUP BY repo, period
"""

PULL_REQUESTS_OPEN_AT_RELEASE_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM releases ORDER BY id, fetched_at DESC),
     p AS (SELECT DISTINCT ON (id) id, repo, created_at FROM pull_requests ORDER BY id, updated_at DESC),
     c AS (SELECT id, closed_at AS moment, 1 AS closes FROM pull_requests WHERE closed_at IS NOT NULL
           UNION SELECT id, merged_at, 1 FROM pull_requests WHERE merged_at IS NOT NULL
           UNION SELECT pull_request_id, created_at, (event <> 'reopened')::INT FROM pull_request_events WHERE event IN ('closed', 'merged', 'reopened')),
     s AS (SELECT r.id AS release_id, p.id, arg_max(closes, (moment, closes)) AS closed
           FROM r JOIN p ON p.repo = r.repo AND p.created_at <= r.published_at LEFT JOIN c ON c.id = p.id AND c.moment <= r.published_at GROUP BY ALL)
SELECT r.id AS release_id, repo, name, published_at, (SELECT count(*) FROM s WHERE s.release_id = r.id AND coalesce(closed, 0) = 0) AS open_prs
FROM r WHERE published_at IS NOT NULL
"""

FIRST_RESPONSE_MONTHLY_SQL = """
WITH i AS (SELECT 'issues' AS source, * FROM (SELECT DISTINCT ON (id) id, repo, user_id, created_at, type FROM issues ORDER BY id, updated_at DESC) WHERE type = 'issue'
           UNION ALL SELECT 'pull_requests', *, NULL FROM (SELECT DISTINCT ON (id) id, repo, user_id, created_at FROM pull_requests ORDER BY id, updated_at DESC)),
     e AS (SELECT 'issues' AS source, issue_id AS item, actor_id, created_at AS moment FROM issue_events
           UNION ALL SELECT 'pull_requests', pull_request_id, actor_id, created_at FROM pull_request_events),
     a AS (SELECT i.source, i.repo, i.id, i.created_at, min(moment) AS moment FROM i LEFT JOIN
             (SELECT e.* FROM e JOIN users u ON u.id = e.actor_id AND u.type = 'User') e
             ON e.source = i.source AND e.item = i.id AND moment > i.created_at AND e.actor_id IS DISTINCT FROM i.user_id GROUP BY ALL)
SELECT source, repo, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*) AS opened, count(moment) AS answered,
       quantile_disc(epoch(moment) - epoch(created_at), 0.5) / 3600 AS median_hours FROM a GROUP BY ALL
"""

STALE_ISSUES_SQL = """
WITH a AS (SELECT id, created_at AS moment, 0 AS effect FROM issues UNION ALL SELECT id, closed_at, 2 FROM issues WHERE closed_at IS NOT NULL
           UNION ALL SELECT issue_id, created_at, CASE event WHEN 'closed' THEN 2 WHEN 'reopened' THEN 1 ELSE 0 END FROM issue_events),
     t AS (SELECT id, moment, max(effect) AS effect FROM a WHERE id IN (SELECT id FROM issues WHERE type = 'issue') GROUP BY ALL)
SELECT id AS issue_id, moment AS quiet_since, moment + INTERVAL 30 DAY AS alert_at FROM t
WHERE alert_at <= TIMESTAMPTZ '2026-12-28 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM t u WHERE u.id = t.id AND u.moment > t.moment AND u.moment < t.moment + INTERVAL 30 DAY)
  AND coalesce((SELECT arg_max(effect, moment) FROM t u WHERE u.id = t.id AND u.moment <= t.moment AND effect > 0), 0) < 2
"""
