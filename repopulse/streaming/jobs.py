"""Streaming versions of the incremental metrics.

Each job reads its table as a stream, keeps exact state in Spark's state
store (de-duplication keys, per-key aggregates), and merges changed keys into
a current table below the shared folder. The functions taking ``(spark,
tables_dir)`` drain the stream from a fresh checkpoint and return the
current result table; ``start`` variants take explicit folders so a
deployment can resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.periods import period_label
from repopulse.operators import lifecycle
from repopulse.operators.actors import commits_since
from repopulse.operators.counters import exclude_assets, running_total, within_spine
from repopulse.plans.extract import SNAPSHOT_COLUMNS, snapshot_batch
from repopulse.plans.people import work_sessions
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.schemas import TABLES
from repopulse.session import output_dir, prepare
from repopulse.sources.tables import read_table
from repopulse.streaming.current_table import CurrentTable, run_until_drained, stream_table

QUIET_DAYS = 30


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = output_dir(spark, name, fresh=True)
    return f"{root}/checkpoint", f"{root}/table"


def commit_activity_updates(commits: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Streaming distinct commits and committers per (repo, week), late rows included.

    Each commit contributes two facts, its sha and its author; one
    de-duplication on (kind, repo, week, value) keeps exactly one copy of
    each in the state store, and one aggregation counts them per kind.
    """
    since = commits_since(commits, window.cutoff, ["repo"]).withColumn("period", period_label("author_date", "weekly"))
    facts = since.select("repo", "period", F.inline(F.array(
        F.struct(F.lit("sha").alias("kind"), F.col("sha").alias("value")),
        F.struct(F.lit("author").alias("kind"), F.col("author_id").alias("value")),
    ))).where(F.col("value").isNotNull())
    return (
        facts.dropDuplicates(["kind", "repo", "period", "value"])
        .groupBy("repo", "period")
        .agg(F.count_if(F.col("kind") == "sha").alias("commits"), F.count_if(F.col("kind") == "author").alias("committers"))
    )


def stream_commit_activity_weekly(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                                  checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """Weekly commit and committer counts per repository, kept current from a commit stream."""
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-commit-activity")
    log = CurrentTable(root, ["repo", "period"], "repo string, period string, commits bigint, committers bigint")
    run_until_drained(commit_activity_updates(stream_table(spark, tables_dir, "commits", files_per_batch)), ck,
                      log.write_batch)
    return log.current(spark)


def stream_new_committers(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                          checkpoint: str | None = None, table: str | None = None,
                          window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each author's first week per repository, moved back when an earlier commit arrives late."""
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-new-committers")
    log = CurrentTable(root, ["repo", "author_id"], "repo string, author_id string, first_at timestamp")
    firsts = commits_since(stream_table(spark, tables_dir, "commits", files_per_batch), window.cutoff, ["repo"]) \
        .groupBy("repo", "author_id").agg(F.min("author_date").alias("first_at"))
    run_until_drained(firsts, ck, log.write_batch)
    return log.current(spark).select("repo", "author_id", period_label("first_at", "weekly").alias("period"))


def _current_state_stream(spark, tables_dir, name, files_per_batch, ck, root) -> DataFrame:
    cols = TABLES[name].fieldNames()
    payload = [c for c in cols if c != "id"]
    latest = stream_table(spark, tables_dir, name, files_per_batch).groupBy("id").agg(
        F.max_by(F.struct(*payload), "updated_at").alias("_row"))
    log = CurrentTable(root, ["id"], TABLES[name])
    run_until_drained(latest.select("id", *[F.col(f"_row.{c}").alias(c) for c in payload]), ck, log.write_batch)
    return log.current(spark).select(*cols)


def stream_issue_upsert(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                        checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """Current-state issue table merged from a stream of fetches; the newest fetch of an id wins."""
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-issues")
    return _current_state_stream(spark, tables_dir, "issues", files_per_batch, ck, root)


def stream_pull_request_upsert(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                               checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """Current-state pull-request table merged from a stream of fetches."""
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-pull-requests")
    return _current_state_stream(spark, tables_dir, "pull_requests", files_per_batch, ck, root)


def stream_star_totals(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                       checkpoint: str | None = None, table: str | None = None,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Weekly new stars and running totals per repository from a star stream.

    Users are a static table joined to the stream; distinct (repo, week,
    account) keys live in the state store. The running total is taken when
    the table is read, over its (repo, week) rows, so a late star shifts
    every later total.
    """
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-star-totals")
    people = read_table(spark, tables_dir, "users").where(F.col("type") == "User").select(F.col("id").alias("_uid"))
    stars = stream_table(spark, tables_dir, "stars", files_per_batch)
    kept = stars.join(people, stars["user_id"] == people["_uid"], "left_semi")
    weekly = (
        within_spine(kept, "starred_at", "weekly", window.start, window.as_of)
        .select("repo", period_label("starred_at", "weekly").alias("period"), "user_id")
        .dropDuplicates(["repo", "period", "user_id"])
        .groupBy("repo", "period").agg(F.count(F.lit(1)).alias("stars_new"))
    )
    log = CurrentTable(root, ["repo", "period"], "repo string, period string, stars_new bigint")
    run_until_drained(weekly, ck, log.write_batch)
    return running_total(log.current(spark), "stars_new", "stars_total", ["repo"]).select(
        "repo", "period", "stars_new", "stars_total")


def stream_download_peaks(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                          checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """Weekly download levels per repository from the appended counter log.

    The state holds the peak per (repo, week, asset name); the level is the
    sum of the current peaks when the table is read.
    """
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-download-peaks")
    assets = exclude_assets(stream_table(spark, tables_dir, "assets", files_per_batch))
    peaks = (
        assets.select("repo", period_label("fetched_at", "weekly").alias("period"), "asset_name", "download_count")
        .groupBy("repo", "period", "asset_name").agg(F.max("download_count").alias("peak"))
    )
    log = CurrentTable(root, ["repo", "period", "asset_name"], "repo string, period string, asset_name string, peak bigint")
    run_until_drained(peaks, ck, log.write_batch)
    return log.current(spark).groupBy("repo", "period").agg(F.sum("peak").cast("long").alias("total"))


def stream_release_downloads(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                             checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """The extract job on a stream of saved responses.

    Each micro-batch's asset readings are written to the snapshot table
    under the batch id, partitioned by fetch date, and its rejected
    responses to the error table; a retried batch replaces its own folder,
    so nothing is lost or repeated across restarts.
    """
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-release-downloads")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = snapshot_batch(batch)
        rows.write.mode("overwrite").partitionBy("fetch_date").parquet(f"{root}/snapshots/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{root}/errors/batch={batch_id}")

    run_until_drained(stream_table(spark, tables_dir, "release_responses", files_per_batch), ck, handle,
                      mode="append")
    columns = snapshot_batch(read_table(spark, tables_dir, "release_responses").limit(0))[0].schema
    return spark.read.schema(columns).parquet(f"{root}/snapshots").select(*SNAPSHOT_COLUMNS)


def issue_activity(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Everything that happens to issues as one stream: ``id``, ``at``, ``effect`` (1 reopens, 2 closes) and whether a fetch says it is an issue."""
    fetched = issues.select("id", (F.col("type") == "issue").alias("is_issue"), F.inline(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(0).alias("effect")), F.struct(F.col("closed_at").alias("at"), F.lit(2).alias("effect")))))
    effect = F.when(F.col("event") == "closed", 2).when(F.col("event") == "reopened", 1).otherwise(0)
    logged = events.select(F.col("issue_id").alias("id"), F.lit(False).alias("is_issue"), F.col("created_at").alias("at"), effect.alias("effect"))
    return fetched.unionByName(logged).where("at is not null")


def stream_stale_issues(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                        checkpoint: str | None = None, table: str | None = None, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """One alert whenever an open issue has been quiet for 30 days, from streams of issues and their events.

    The state holds each issue's different times of activity. A batch rewrites the alerts of the issues it
    touches, so late activity takes back an alert that it disproves, and a restart neither loses nor
    repeats one.
    """
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-stale-issues")
    log = CurrentTable(root, ["issue_id"], "issue_id bigint, alerts array<struct<quiet_since:timestamp,alert_at:timestamp>>")
    activity = issue_activity(*(stream_table(spark, tables_dir, name, files_per_batch) for name in ("issues", "issue_events")))
    histories = activity.groupBy("id").agg(F.max("is_issue").alias("is_issue"), F.collect_set(F.struct("at", "effect")).alias("history"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("is_issue")
        spells = lifecycle.quiet_spells(batch.select("id", F.inline("history")), QUIET_DAYS, window.as_of)
        alerts = spells.groupBy("id").agg(F.collect_list(F.struct("quiet_since", "alert_at")).alias("alerts"))
        log.write_batch(batch.select("id").join(alerts, "id", "left").withColumnRenamed("id", "issue_id"), batch_id)

    run_until_drained(histories, ck, handle)
    found = log.current(spark)
    return found.select("issue_id", F.inline("alerts"))


def stream_commit_sessions(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                           checkpoint: str | None = None, table: str | None = None, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Working sessions from a commit stream; a late commit can join two sessions into one.

    The stream keeps each commit once. Sessions are put together when the table is read.
    """
    prepare(spark)
    ck, root = (checkpoint, table) if checkpoint else _folders(spark, "stream-commit-sessions")
    key = ["author_id", "repo", "sha"]
    log = CurrentTable(root, key, "author_id string, repo string, sha string, author_date timestamp")
    commits = commits_since(stream_table(spark, tables_dir, "commits", files_per_batch), window.cutoff).where("author_id is not null")
    run_until_drained(commits.select(*key, "author_date").dropDuplicates(key), ck, log.write_batch, mode="append")
    return work_sessions(log.current(spark))
