"""Popularity and activity over all levels: bursts of stars, and one table of totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.periods import month_label
from repopulse.operators import counters
from repopulse.operators.segments import cut_series
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

SEGMENT_PENALTY = 12.0
SKETCH_SIZE = 12  # 4,096 registers: a standard error of 1.6%


def star_change_points(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Stretches of weeks in which a repository won stars at a steady rate, from one change of its popularity to the next.

    Only the whole weeks of the window count. Square roots make weeks of any level vary alike. A repository's
    stars are counted per week before they meet, so a series has one value per week whatever its size.
    """
    prepare(spark)
    first, end = (day + dt.timedelta(-day.weekday() % 7 if up else -day.weekday())
                  for day, up in ((dt.date.fromisoformat(window.start), True), (dt.date.fromisoformat(window.as_of), False)))
    weeks = (end - first).days // 7
    stars = counters.user_stars(read_table(spark, tables_dir, "stars"), read_table(spark, tables_dir, "users"))
    week = F.floor(F.datediff(F.to_date("starred_at"), F.lit(first)) / 7).cast("int")
    counts = stars.select("repo", "user_id", week.alias("week")).where(F.col("week").between(0, weeks - 1)).groupBy("repo", "week").agg(
        F.count_distinct("user_id").alias("stars"))
    series = counts.groupBy("repo").agg(F.map_from_entries(F.collect_list(F.struct("week", "stars"))).alias("found")).select(
        "repo", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0))).alias("stars"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for repo, values in zip(batch["repo"], batch["stars"]):
                starts = cut_series(2 * np.sqrt(np.asarray(values, float)), SEGMENT_PENALTY)
                rows += [(repo, low, high - low, int(sum(values[low:high]))) for low, high in zip(starts, [*starts[1:], weeks])]
            yield pd.DataFrame(rows, columns=["repo", "start", "weeks", "stars"])

    return series.mapInPandas(cut, "repo string, start int, weeks int, stars bigint").select(
        "repo", F.date_add(F.lit(first), F.col("start") * 7).alias("start_week"),
        F.date_add(F.lit(first), (F.col("start") + F.col("weeks") - 1) * 7).alias("end_week"), "weeks", "stars", (F.col("stars") / F.col("weeks")).alias("mean_stars"))


def activity_rollup(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Commits, committers and stargazers per repository, owner and overall, by month and in total.

    ``*`` stands for all values of a column. Commits are exact. People are estimated from sketches of 4,096
    registers, so each is counted once wherever they appear: two rows in three are within 1.6%, and small numbers are exact.
    """
    prepare(spark)
    since = F.lit(window.cutoff).cast("timestamp")
    commits = (read_table(spark, tables_dir, "commits").where(F.col("author_date") >= since)
               .groupBy("repo", "sha").agg(F.min(F.struct("author_date", "raw_author")).alias("own"))
               .select("repo", month_label(F.col("own.author_date")).alias("period"), F.lit(1).alias("commit"), F.col("own.raw_author").alias("author")))
    stars = read_table(spark, tables_dir, "stars").where(F.col("starred_at") >= since).select("repo", month_label("starred_at").alias("period"), "user_id")
    monthly = commits.unionByName(stars, allowMissingColumns=True).groupBy(F.substring_index("repo", "/", 1).alias("owner"), "repo", "period").agg(
        F.coalesce(F.sum("commit"), F.lit(0)).alias("commits"), F.hll_sketch_agg("author", SKETCH_SIZE).alias("authors"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    owner, repo, period = (F.col(c) for c in ("owner", "repo", "period"))
    levels = [[owner, repo, period], [owner, period], [period], [owner, repo], [owner], []]
    people = [F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double").alias(name) for sketch, name in (("authors", "committers"), ("users", "stargazers"))]
    return monthly.groupingSets(levels, owner, repo, period).agg(F.sum("commits").alias("commits"), *people).select(
        *(F.coalesce(c, F.lit("*")).alias(c._jc.toString()) for c in (owner, repo, period)), "commits", "committers", "stargazers")
