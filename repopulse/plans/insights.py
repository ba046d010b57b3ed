"""Further analyses of the activity tables: streaks, cohorts, rankings, identities, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.periods import hours_between, period_label
from repopulse.operators import actors, counters, identity, lifecycle, sketches
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

KEYS = ["repo"]


def _commits(spark, tables_dir, window):
    return actors.commits_since(read_table(spark, tables_dir, "commits"), window.cutoff, KEYS)


def committer_streaks(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per author and repository: active spine weeks and the longest run of consecutive ones."""
    prepare(spark)
    frames = actors.actor_frames(_commits(spark, tables_dir, window), "weekly", window.start, window.as_of, KEYS)
    return actors.active_streaks(frames, KEYS)


def committer_cohort_retention_monthly(spark: SparkSession, tables_dir: str,
                                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Authors of each first-month cohort active in each later month, per repository."""
    prepare(spark)
    return actors.cohort_activity(_commits(spark, tables_dir, window), "monthly", KEYS)


def top_committers_by_repo(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The ten authors with most distinct commits per repository since the cutoff."""
    prepare(spark)
    return actors.top_authors(_commits(spark, tables_dir, window), 10, KEYS)


def match_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities whose email belongs to the organisation."""
    prepare(spark)
    return identity.match_emails(read_table(spark, tables_dir, "raw_authors"))


def author_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities sharing a name with an organisation-matched identity, once per match."""
    prepare(spark)
    authors = read_table(spark, tables_dir, "raw_authors")
    return identity.author_aliases(authors, identity.match_emails(authors))


def org_commit_share_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Commits and committers per spine week that come from the organisation's identities.

    Commits of a repository with equal sha are copies, so a sha has one author
    and one week: distinct commits are summed over (repo, week, author)
    groups. Reducing to those groups before joining the organisation's ids
    means the join sees one row per author and week, never a hot author's
    commits.
    """
    prepare(spark)
    commits = counters.within_spine(_commits(spark, tables_dir, window), "author_date", "weekly",
                                    window.start, window.as_of)
    per_author = (
        commits.select(*KEYS, period_label("author_date", "weekly").alias("period"), "author_id", "sha")
        .groupBy(*KEYS, "period", "author_id")
        .agg(F.count_distinct("sha").alias("_n"))
    )
    org = identity.org_identities(read_table(spark, tables_dir, "raw_authors")).select(
        F.col("id").alias("author_id"), F.lit(True).alias("_org"))
    joined = per_author.join(org, "author_id", "left")
    is_org = F.coalesce(F.col("_org"), F.lit(False))
    return joined.groupBy(*KEYS, "period").agg(
        F.sum("_n").cast("long").alias("commits"),
        F.sum(F.when(is_org, F.col("_n")).otherwise(0)).cast("long").alias("org_commits"),
        F.count_if(is_org).cast("long").alias("org_committers"),
    )


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of identities sharing names or emails."""
    prepare(spark)
    return identity.identity_clusters(read_table(spark, tables_dir, "raw_authors"))


def approx_committers_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Exact commits and sketched distinct committers per repository and week."""
    prepare(spark)
    commits = _commits(spark, tables_dir, window)
    return (
        commits.select(*KEYS, period_label("author_date", "weekly").alias("period"), "sha", "author_id")
        .groupBy(*KEYS, "period")
        .agg(F.count_distinct("sha").alias("commits"),
             sketches.approx_distinct("author_id", 12).alias("committers_approx"))
    )


def approx_stargazers_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rows and sketched distinct starring accounts per repository."""
    prepare(spark)
    stars = read_table(spark, tables_dir, "stars")
    return stars.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                    sketches.approx_distinct("user_id", 16).alias("stargazers_approx"))


def _merge_hours(spark, tables_dir):
    prs = lifecycle.current_pull_requests(read_table(spark, tables_dir, "pull_requests"), KEYS,
                                          ("created_at", "merged_at"))
    return prs.where(F.col("merged_at").isNotNull()).select(
        *KEYS, period_label("created_at", "monthly").alias("period"), hours_between("created_at", "merged_at").alias("h"))


def merge_time_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of hours to merge per repository and month."""
    prepare(spark)
    q = sketches.nearest_rank_quantiles(_merge_hours(spark, tables_dir), "h", [0.5, 0.9], [*KEYS, "period"])
    return q.select(*KEYS, "period", F.col("n").cast("long").alias("merged"),
                    F.col("q50").alias("p50_hours"), F.col("q90").alias("p90_hours"))


def approx_merge_time_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to merge (rank error at most n / 1000)."""
    prepare(spark)
    q = sketches.approx_quantiles(_merge_hours(spark, tables_dir), "h", [0.5, 0.9], [*KEYS, "period"], 1000)
    return q.select(*KEYS, "period", F.col("n").cast("long").alias("merged"),
                    F.col("q50").alias("p50_hours"), F.col("q90").alias("p90_hours"))


def approx_top_committers(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Heaviest committers across repositories from mergeable partition summaries.

    Commits are reduced to distinct (repo, sha) pairs first (repeated rows
    must not count twice); estimates never fall below the exact count and
    exceed it by at most 0.1% of all pairs.
    """
    prepare(spark)
    pairs = _commits(spark, tables_dir, window).where(F.col("author_id").isNotNull()).dropDuplicates(["repo", "sha"])
    hitters = sketches.heavy_hitters(pairs.select("author_id"), "author_id", epsilon=0.001, top=20)
    return hitters.select("author_id", F.col("estimate").alias("commits_approx"))
