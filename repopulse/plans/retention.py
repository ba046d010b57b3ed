"""Which recently active committers will come back to a repository."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import prepare, shared_dir
from repopulse.sources.tables import read_table

REFERENCE_TIME = dt.date(2026, 6, 28)
HORIZON_DAYS = 180
HISTORY_DAYS = 365
RECENT_DAYS = (30, 90, 180, 365)
#: How many horizons before the reference time the model learns from.
TRAINING_SNAPSHOTS = 3
FEATURES = ["idle", "age", *(f"active_{n}" for n in RECENT_DAYS)]


def snapshot(days: DataFrame, at: dt.date) -> DataFrame:
    """Everyone active in the year before ``at``: features from before it, and whether they ``returned`` in the horizon after.

    ``days`` holds the different (repo, author_id, day) with a commit.
    """
    ago = F.datediff(F.lit(at), "day")  # at least 1 before the reference time
    active = [F.log1p(F.count_if((ago > 0) & (ago <= n))).alias(f"active_{n}") for n in RECENT_DAYS]
    rows = days.where(ago > -HORIZON_DAYS).groupBy("repo", "author_id").agg(
        F.log1p(F.min(F.when(ago > 0, ago))).alias("idle"), F.log1p(F.max(F.when(ago > 0, ago))).alias("age"), *active, (F.min(ago) <= 0).alias("returned"))
    return rows.where(F.col("idle") <= F.log1p(F.lit(HISTORY_DAYS)))


def return_probabilities(days: DataFrame, at: dt.date) -> DataFrame:
    """``repo, author_id, returned, probability`` at ``at``, by a logistic regression on earlier snapshots.

    Every outcome learned from lies before ``at``. Without anyone to learn from, the probability is one half.
    """
    past = None
    for i in range(1, TRAINING_SNAPSHOTS + 1):
        rows = snapshot(days.where(F.col("day") < F.lit(at)), at - dt.timedelta(days=i * HORIZON_DAYS))
        past = rows if past is None else past.unionByName(rows)
    now = snapshot(days, at)
    if past.select("returned").distinct().count() < 2:
        return now.select("repo", "author_id", "returned", F.lit(0.5).alias("probability"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(assemble.transform(past.withColumn("label", F.col("returned").cast("double"))))
    return model.transform(assemble.transform(now)).select("repo", "author_id", "returned", vector_to_array("probability")[1].alias("probability"))


def committer_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each committer of the last year commits to the repository again within half a year."""
    prepare(spark)
    shared_dir(spark)
    commits = read_table(spark, tables_dir, "commits").where("raw_author is not null")
    days = commits.select("repo", F.col("raw_author").alias("author_id"), F.to_date("author_date").alias("day")).distinct().checkpoint()  # read for each snapshot
    return return_probabilities(days, REFERENCE_TIME)
