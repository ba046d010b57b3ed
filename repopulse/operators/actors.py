"""Commits and the people behind them: activity, first appearance, recurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.periods import as_date, period_label
from repopulse.operators.spine import broadcast_spine, keyed_spine


def commits_since(commits: DataFrame, cutoff, keys: Sequence[str] = ("repo",)) -> DataFrame:
    """Commits authored at or after ``cutoff``: ``keys, sha, author_id, author_date``.

    The comparison is on the timestamp, so it is pushed into the Parquet scan.
    Repeated rows and NULL authors are kept.
    """
    ts = F.lit(as_date(cutoff)).cast("timestamp")
    return commits.where(F.col("author_date") >= ts).select(
        *keys, "sha", F.col("raw_author").alias("author_id"), "author_date"
    )


def commit_activity(commits: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct commit hashes and distinct non-NULL authors per period.

    Input is ``commits_since`` output. Exact distinct counts: Spark expands
    the two distinct columns and pre-aggregates each before shuffling on the
    (key, period, value) triple, so a hot repository or author never lands in
    one task.
    """
    keys = list(keys)
    return (
        commits.select(*keys, period_label("author_date", grain).alias("period"), "sha", "author_id")
        .groupBy(*keys, "period")
        .agg(F.count_distinct("sha").alias("commits"), F.count_distinct("author_id").alias("committers"))
    )


def first_seen(commits: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Each author's first period, NULL author included as one author.

    The earliest time is aggregated (fixed-width, map-side combined) and
    labelled afterwards; labels are monotone in time, so this equals the
    smallest label.
    """
    keys = list(keys)
    return (
        commits.groupBy(*keys, "author_id")
        .agg(F.min("author_date").alias("_first"))
        .select(*keys, "author_id", period_label("_first", grain).alias("period"))
    )


def new_actors(first: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Size of each first-seen cohort: ``keys, period, new``."""
    keys = list(keys)
    return first.groupBy(*keys, "period").agg(F.count(F.lit(1)).alias("new"))


def actor_frames(commits: DataFrame, grain: str, start, as_of, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (keys, author, period, frame) of non-NULL authors inside the spine.

    Commits are reduced to distinct (key, author, period) first, so an author
    with thousands of commits in a week costs one row; the spine is a
    broadcast of a size bounded by its date range.
    """
    keys = list(keys)
    spine = keyed_spine(commits.sparkSession.range(1), [], start, as_of, grain)
    active = (
        commits.where(F.col("author_id").isNotNull())
        .select(*keys, "author_id", period_label("author_date", grain).alias("period"))
        .distinct()
    )
    return active.join(broadcast_spine(spine), "period", "inner")


def actor_periods(commits: DataFrame, grain: str, start, as_of, keys: Sequence[str] = ()) -> DataFrame:
    """Who was active in each spine period, idle periods as one NULL-author row.

    Keys are those with at least one commit in ``commits``.
    """
    keys = list(keys)
    active = (
        commits.select(*keys, "author_id", period_label("author_date", grain).alias("period"))
        .distinct()
    )
    key_rows = commits.select(*keys).distinct() if keys else commits.sparkSession.range(1)
    grid = keyed_spine(key_rows, keys, start, as_of, grain)
    joined = grid.join(active, [*keys, "period"], "left")
    return joined.select(*keys, "period", "frame", "author_id")


def recurrent_actors(frames: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Authors active in a spine period and in the one just before it.

    ``frames`` is ``actor_frames`` output. The previous active frame of each
    (key, author) comes from ``lag``; the partition holds one row per active
    period of one author, bounded by the spine length. Only periods with at
    least one recurrent author get a row.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "author_id").orderBy("frame")
    return (
        frames.withColumn("_prev", F.lag("frame").over(w))
        .where(F.col("_prev") == F.col("frame") - 1)
        .groupBy(*keys, "period")
        .agg(F.count(F.lit(1)).alias("recurrent"))
    )


def distinct_commits(commits: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct commit hashes per period: ``keys, period, commits``."""
    keys = list(keys)
    return commits.groupBy(*keys, period_label("author_date", grain).alias("period")).agg(F.count_distinct("sha").alias("commits"))


def actor_activity(commits: DataFrame, grain: str, start, as_of, keys: Sequence[str] = ()) -> DataFrame:
    """Active, new and recurrent authors per period, all from one scan of ``commits``.

    The figures equal those of ``commit_activity``, ``new_actors`` and ``recurrent_actors``: the NULL
    author counts as new once, and never as active or recurrent. Commits are reduced to one row
    per (keys, author, period) first, so an author's window holds at most one row per period.
    """
    keys = list(keys)
    spine = keyed_spine(commits.sparkSession.range(1), [], start, as_of, grain)
    periods = commits.select(*keys, "author_id", period_label("author_date", grain).alias("period")).distinct()
    w = Window.partitionBy(*keys, "author_id").orderBy("period")
    known = F.col("author_id").isNotNull()
    rows = periods.join(broadcast_spine(spine), "period", "left").select(
        *keys, "period", known.alias("active"), F.lag("period").over(w).isNull().alias("new"),
        (known & (F.lag("frame").over(w) == F.col("frame") - 1)).alias("recurrent"))
    return rows.groupBy(*keys, "period").agg(*[F.count_if(c).alias(c) for c in ("active", "new", "recurrent")])


def active_streaks(frames: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, author): active periods, the longest run of consecutive frames and where it ends.

    Gaps and islands: within an author's frames in order, ``frame - row_number``
    is constant along a run of consecutive frames. Ties on length go to the
    latest run.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "author_id").orderBy("frame")
    runs = (
        frames.withColumn("_island", F.col("frame") - F.row_number().over(w))
        .groupBy(*keys, "author_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.max_by("period", "frame").alias("_end"),
             F.max("frame").alias("_end_frame"))
    )
    return runs.groupBy(*keys, "author_id").agg(
        F.sum("_len").cast("int").alias("weeks_active"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.max_by("_end", F.struct("_len", "_end_frame")).alias("streak_end"),
    )


def cohort_activity(commits: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Authors of each first-period cohort that are active again in each later period.

    ``commits`` is ``commits_since`` output; NULL authors are left out.
    ``months_since`` counts periods of the grain between cohort and period
    (months for the monthly grain).
    """
    keys = list(keys)
    active = (
        commits.where(F.col("author_id").isNotNull())
        .select(*keys, "author_id", period_label("author_date", grain).alias("period"))
        .distinct()
    )
    cohort = active.groupBy(*keys, "author_id").agg(F.min("period").alias("cohort"))
    joined = active.join(cohort, [*keys, "author_id"], "inner")
    if grain == "monthly":
        since = (
            (F.substring("period", 1, 4).cast("int") - F.substring("cohort", 1, 4).cast("int")) * 12
            + F.substring("period", 6, 2).cast("int") - F.substring("cohort", 6, 2).cast("int")
        )
    else:
        raise ValueError("cohort_activity supports the monthly grain")
    return (
        joined.groupBy(*keys, "cohort", "period")
        .agg(F.count(F.lit(1)).alias("authors"))
        .withColumn("months_since", since.cast("int"))
        .select(*keys, "cohort", "period", "months_since", "authors")
    )


def top_authors(commits: DataFrame, n: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The ``n`` authors with most distinct commits per key; ties by author id.

    Counts are aggregated first (one row per key and author); the rank window
    then sorts author counts, not commits.
    """
    keys = list(keys)
    counts = (
        commits.where(F.col("author_id").isNotNull())
        .groupBy(*keys, "author_id")
        .agg(F.count_distinct("sha").alias("commits"))
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("commits"), F.asc("author_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(*keys, "author_id", "commits", "rank")
    )
