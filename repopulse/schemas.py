"""Declared schemas of the activity tables, API responses and report rows.

Tables are always read with these schemas, so columns bind by name and a file
with extra or reordered columns still loads the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMITS = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("author_date", T.TimestampType()),
    T.StructField("committer_date", T.TimestampType()),
    T.StructField("raw_author", T.StringType()),
    T.StructField("raw_committer", T.StringType()),
    T.StructField("message", T.StringType()),
])

RAW_AUTHORS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

STARS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("starred_at", T.TimestampType()),
])

ISSUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])

PULL_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("draft", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
])

ASSETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("release_name", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("download_count", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RELEASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("prerelease", T.BooleanType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def _events(item: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("repo", T.StringType()),
        T.StructField(item, T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ])


ISSUE_EVENTS = _events("issue_id")
PULL_REQUEST_EVENTS = _events("pull_request_id")

RELEASE_RESPONSES = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "commits": COMMITS,
    "raw_authors": RAW_AUTHORS,
    "users": USERS,
    "stars": STARS,
    "issues": ISSUES,
    "pull_requests": PULL_REQUESTS,
    "assets": ASSETS,
    "releases": RELEASES,
    "issue_events": ISSUE_EVENTS,
    "pull_request_events": PULL_REQUEST_EVENTS,
    "release_responses": RELEASE_RESPONSES,
}

# The release-API payload: repository -> releases -> assets.
RELEASE_ASSET = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("downloadCount", T.LongType()),
])
RELEASE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("releaseAssets", T.StructType([
        T.StructField("nodes", T.ArrayType(RELEASE_ASSET)),
    ])),
])
RELEASES_DATA = T.StructType([
    T.StructField("repository", T.StructType([
        T.StructField("releases", T.StructType([
            T.StructField("nodes", T.ArrayType(RELEASE)),
        ])),
    ])),
])
RESPONSE_BODY = T.StructType([
    T.StructField("data", RELEASES_DATA),
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("__end", T.BooleanType()),
])

# Report columns in output order, with their types.
REPORT_METRICS: list[tuple[str, T.DataType]] = [
    ("commits", T.LongType()),
    ("committers", T.LongType()),
    ("committers_new", T.LongType()),
    ("committers_recurrent", T.LongType()),
    ("issues_new", T.LongType()),
    ("issues_closed", T.LongType()),
    ("issues_open_total", T.LongType()),
    ("issues_closed_total", T.LongType()),
    ("pr_new", T.LongType()),
    ("pr_closed", T.LongType()),
    ("pr_merged", T.LongType()),
    ("pr_open_total", T.LongType()),
    ("pr_closed_total", T.LongType()),
    ("pr_time_to_merge_mean_hours", T.DoubleType()),
    ("stars_new", T.LongType()),
    ("stars_total", T.LongType()),
    ("downloads_total", T.LongType()),
]
METRIC_NAMES = [name for name, _ in REPORT_METRICS]

SUMMARY_FIELDS = ["stars", "downloads", "pr_open", "issues_open", "committers", "committers_recurrent"]

# The written report document: one JSON object per line.
SERIES = T.StructType(
    [T.StructField("date", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.ArrayType(dtype)) for name, dtype in REPORT_METRICS]
)
REPORT_DOCUMENT = T.StructType([
    T.StructField("summary", T.StructType([T.StructField(f, T.LongType()) for f in SUMMARY_FIELDS])),
    T.StructField("timeseries", T.MapType(T.StringType(), SERIES)),
    T.StructField("updated_at", T.StringType()),
])
