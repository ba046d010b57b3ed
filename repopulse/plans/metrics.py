"""Single-metric jobs over a folder of activity tables, one row per repository and period.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.periods import period_label
from repopulse.operators import actors, counters, lifecycle
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

KEYS = ["repo"]


def _commits_since(spark: SparkSession, tables_dir: str, window: ReportWindow) -> DataFrame:
    return actors.commits_since(read_table(spark, tables_dir, "commits"), window.cutoff, KEYS)


def commits_since(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Commits authored at or after the cutoff: repo, sha, author_id, author_date."""
    prepare(spark)
    return _commits_since(spark, tables_dir, window)


def assign_period(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Every commit row with the period label of its author date."""
    prepare(spark)
    commits = read_table(spark, tables_dir, "commits")
    return commits.select("repo", "sha", "author_date", period_label("author_date", grain).alias("period"))


def assign_period_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_period(spark, tables_dir, "weekly")


def assign_period_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_period(spark, tables_dir, "monthly")


def commit_activity(spark: SparkSession, tables_dir: str, grain: str,
                    window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Distinct commits and committers per repository and period."""
    prepare(spark)
    return actors.commit_activity(_commits_since(spark, tables_dir, window), grain, KEYS)


def commit_activity_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_activity(spark, tables_dir, "weekly")


def commit_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_activity(spark, tables_dir, "monthly")


def first_seen_committers(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each author's first week per repository since the cutoff (NULL author is one author)."""
    prepare(spark)
    return actors.first_seen(_commits_since(spark, tables_dir, window), "weekly", KEYS)


def new_committers_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Authors whose first commit since the cutoff falls in each week."""
    prepare(spark)
    first = actors.first_seen(_commits_since(spark, tables_dir, window), "weekly", KEYS)
    return actors.new_actors(first, KEYS)


def actor_periods_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Who committed in each spine week; idle weeks as one row with a NULL author."""
    prepare(spark)
    return actors.actor_periods(_commits_since(spark, tables_dir, window), "weekly", window.start, window.as_of, KEYS)


def recurrent_committers_weekly(spark: SparkSession, tables_dir: str,
                                window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Authors active in a spine week and in the spine week before it."""
    prepare(spark)
    frames = actors.actor_frames(_commits_since(spark, tables_dir, window), "weekly", window.start, window.as_of, KEYS)
    return actors.recurrent_actors(frames, KEYS)


def only_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue rows that are real issues, every fetch kept."""
    prepare(spark)
    return lifecycle.only_issues(read_table(spark, tables_dir, "issues"))


def non_draft_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull request rows known not to be drafts, every fetch kept."""
    prepare(spark)
    return lifecycle.non_draft(read_table(spark, tables_dir, "pull_requests"))


def _issues(spark, tables_dir):
    return lifecycle.current_issues(read_table(spark, tables_dir, "issues"), KEYS)


def _prs(spark, tables_dir, columns=("draft", "created_at", "closed_at", "merged_at")):
    return lifecycle.current_pull_requests(read_table(spark, tables_dir, "pull_requests"), KEYS, columns)


def issues_new_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues opened per repository and week, current state per id."""
    prepare(spark)
    return lifecycle.count_by_period(_issues(spark, tables_dir), "created_at", "weekly", KEYS)


def issues_closed_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues closed per repository and week, current state per id."""
    prepare(spark)
    return lifecycle.count_by_period(_issues(spark, tables_dir), "closed_at", "weekly", KEYS)


def issue_backlog(spark: SparkSession, tables_dir: str, grain: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Issues open and closed at the end of every spine period, per repository."""
    prepare(spark)
    return lifecycle.backlog(_issues(spark, tables_dir), "created_at", "closed_at", grain,
                             window.start, window.as_of, KEYS)


def issue_backlog_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issue_backlog(spark, tables_dir, "weekly")


def issue_backlog_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issue_backlog(spark, tables_dir, "monthly")


def pr_new_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-draft pull requests opened per repository and week."""
    prepare(spark)
    return lifecycle.count_by_period(lifecycle.non_draft(_prs(spark, tables_dir)), "created_at", "weekly", KEYS)


def pr_closed_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests closed (merged or not) per repository and week."""
    prepare(spark)
    return lifecycle.count_by_period(_prs(spark, tables_dir), "closed_at", "weekly", KEYS)


def pr_backlog_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pull requests open and closed at the end of every spine week, drafts included."""
    prepare(spark)
    return lifecycle.backlog(_prs(spark, tables_dir), "created_at", "closed_at", "weekly",
                             window.start, window.as_of, KEYS)


def time_to_merge_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged pull requests and mean hours to merge, by week of creation."""
    prepare(spark)
    return lifecycle.time_to_resolve(_prs(spark, tables_dir), "created_at", "merged_at", "weekly", KEYS)


def merged_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged pull requests in their current state, with hours to merge."""
    prepare(spark)
    return lifecycle.merged_pull_requests(_prs(spark, tables_dir))


def issue_time_to_close_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed issues and mean hours to close, by month of creation; closings before creation left out."""
    prepare(spark)
    issues = _issues(spark, tables_dir).where(F.col("closed_at") >= F.col("created_at"))
    return lifecycle.time_to_resolve(issues, "created_at", "closed_at", "monthly", KEYS, count_name="closed")


def exclude_checksum_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download-counter rows without checksum files."""
    prepare(spark)
    return counters.exclude_assets(read_table(spark, tables_dir, "assets"))


def user_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars given by known personal accounts."""
    prepare(spark)
    return counters.user_stars(read_table(spark, tables_dir, "stars"), read_table(spark, tables_dir, "users"))


def _stars_new(spark, tables_dir, window):
    stars = counters.user_stars(read_table(spark, tables_dir, "stars"), read_table(spark, tables_dir, "users"))
    return counters.stars_new(stars, "weekly", window.start, window.as_of, KEYS)


def stars_new_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Distinct personal accounts starring each repository per spine week."""
    prepare(spark)
    return _stars_new(spark, tables_dir, window).withColumnRenamed("stars_new", "n")


def star_running_total_weekly(spark: SparkSession, tables_dir: str,
                              window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Weekly new stars and their running total per repository."""
    prepare(spark)
    return counters.running_total(_stars_new(spark, tables_dir, window), "stars_new", "stars_total", KEYS)


def _assets(spark, tables_dir):
    return counters.exclude_assets(read_table(spark, tables_dir, "assets"))


def counter_peaks_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest counter reading per repository, week and asset name."""
    prepare(spark)
    return counters.counter_peaks(_assets(spark, tables_dir), "weekly", KEYS)


def downloads_total_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download level per repository and week."""
    prepare(spark)
    return counters.downloads_total(counters.counter_peaks(_assets(spark, tables_dir), "weekly", KEYS), KEYS)


def downloads_by_release_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download level per repository, release and week."""
    prepare(spark)
    return counters.downloads_by_release(_assets(spark, tables_dir), "weekly", KEYS)


def download_increments_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily downloads per counter, tolerating gaps and restarts."""
    prepare(spark)
    return counters.daily_increments(_assets(spark, tables_dir), KEYS)
