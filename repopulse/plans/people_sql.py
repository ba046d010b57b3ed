"""The queries on people in plain SQL (DuckDB dialect), for tests."""

# Two names are one edit apart if they are equal after their common beginning and one more character of the longer, or of both.
SIMILAR_IDENTITIES_SQL = """
WITH n AS (SELECT name, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f, count(*) AS identities
           FROM raw_authors WHERE name <> '' GROUP BY ALL),
     p AS (SELECT x.name AS a, y.name AS b, x.f AS g, y.f AS h, x.identities AS i, y.identities AS j
           FROM n x JOIN n y ON encode(x.name) < encode(y.name) AND abs(length(x.f) - length(y.f)) <= 1),
     q AS (SELECT *, (SELECT count(*) FROM range(length(g) + 1) r(k) WHERE left(g, k) = left(h, k)) - 1 AS same FROM p)
SELECT a AS name_a, b AS name_b, (g <> h)::INT AS edits, i AS identities_a, j AS identities_b
FROM q WHERE substr(g, same + 1 + (length(g) >= length(h))::INT) = substr(h, same + 1 + (length(h) >= length(g))::INT) OR g = h
"""

FORK_OVERLAP_SQL = """
WITH c AS (SELECT repo, sha, max(author_date) AS day FROM commits GROUP BY ALL), n AS (SELECT repo, count(*) AS n FROM c GROUP BY ALL)
SELECT x.repo AS repo_a, y.repo AS repo_b, count(*) AS shared, count(*) / any_value(a.n) AS share_a, count(*) / any_value(b.n) AS share_b,
       max(greatest(x.day, y.day)) AS last_shared
FROM c x JOIN c y ON x.sha = y.sha AND x.repo < y.repo JOIN n a ON a.repo = x.repo JOIN n b ON b.repo = y.repo GROUP BY x.repo, y.repo
"""

COMMIT_SESSIONS_SQL = """
WITH c AS (SELECT *, author_date - lag(author_date) OVER (PARTITION BY raw_author ORDER BY author_date) AS pause FROM commits
           WHERE author_date >= TIMESTAMPTZ '2022-03-16 00:00:00+00' AND raw_author IS NOT NULL),
     s AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 2 HOUR) OVER (PARTITION BY raw_author ORDER BY author_date) AS n FROM c)
SELECT raw_author AS author_id, min(author_date) AS started_at, max(author_date) AS ended_at, count(DISTINCT sha) AS commits, count(DISTINCT repo) AS repos
FROM s GROUP BY raw_author, n
"""

REFETCH_WORKLIST_SQL = """
WITH m AS (SELECT 'raw_authors' AS target, raw_author AS id, repo, author_date AS day FROM commits
           UNION ALL SELECT 'raw_authors', raw_committer, repo, author_date FROM commits
           UNION ALL SELECT 'users', user_id::VARCHAR, repo, starred_at FROM stars
           UNION ALL SELECT 'users', user_id::VARCHAR, repo, created_at FROM issues
           UNION ALL SELECT 'users', user_id::VARCHAR, repo, created_at FROM pull_requests
           UNION ALL SELECT 'users', actor_id::VARCHAR, repo, created_at FROM issue_events
           UNION ALL SELECT 'users', actor_id::VARCHAR, repo, created_at FROM pull_request_events
           UNION ALL SELECT 'issues', issue_id::VARCHAR, repo, created_at FROM issue_events
           UNION ALL SELECT 'pull_requests', pull_request_id::VARCHAR, repo, created_at FROM pull_request_events),
     k AS (SELECT 'raw_authors' AS target, id FROM raw_authors UNION ALL SELECT 'users', id::VARCHAR FROM users
           UNION ALL SELECT 'issues', id::VARCHAR FROM issues UNION ALL SELECT 'pull_requests', id::VARCHAR FROM pull_requests)
SELECT target, id, count(DISTINCT repo) AS repos, max(day) AS last_mentioned FROM m ANTI JOIN k USING (target, id) WHERE id IS NOT NULL GROUP BY ALL
"""
