"""Forward-looking analyses: star growth forecasts and a time-to-merge model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.periods import week_label
from repopulse.operators import counters, lifecycle
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

FORECAST_SCHEMA = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("stars_forecast", T.DoubleType()),
])


#: Smoothing of level and trend that a series may choose from: slow, quick, and quick in both.
SMOOTHING = ((0.1, 0.02), (0.3, 0.02), (0.3, 0.1), (0.8, 0.5))


def _smooth(values: np.ndarray, alpha: float, beta: float, damping: float) -> tuple[float, float, float]:
    """Level and trend after the last value, and the mean squared error of forecasting each value from those before it."""
    level, trend, error = float(values[0]), 0.0, 0.0
    for v in values[1:]:
        expected = level + damping * trend
        error += (v - expected) ** 2
        level, before = alpha * float(v) + (1 - alpha) * expected, level
        trend = beta * (level - before) + (1 - beta) * damping * trend
    return level, trend, error / len(values)


def holt_forecast(values: np.ndarray, horizon: int, alpha: float = 0.1, beta: float = 0.02,
                  damping: float = 0.9) -> np.ndarray:
    """Damped-trend exponential smoothing (Holt) of a series; forecasts for 1..horizon steps, at least 0."""
    if len(values) == 0:
        return np.zeros(horizon)
    level, trend, _ = _smooth(values, alpha, beta, damping)
    steps = np.cumsum(damping ** np.arange(1, horizon + 1))
    return np.maximum(level + steps * trend, 0.0)


def fitted_forecast(values: np.ndarray, horizon: int) -> np.ndarray:
    """``holt_forecast`` with the smoothing that would have forecast the series' own values best."""
    if len(values) == 0:
        return np.zeros(horizon)
    return holt_forecast(values, horizon, *min(SMOOTHING, key=lambda s: _smooth(values, *s, 0.9)[2]))


def _forecaster(horizon: int, skipped: int, first_week: dt.date):
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values("frame")["stars_new"].to_numpy(dtype=float)
        return pd.DataFrame({
            "repo": pdf["repo"].iloc[0],
            "step": np.arange(1, horizon + 1, dtype="int32"),
            "week_start": [first_week + dt.timedelta(weeks=k) for k in range(horizon)],
            "stars_forecast": fitted_forecast(values, skipped + horizon)[skipped:],
        })
    return forecast


def weekly_star_history(stars: DataFrame, users: DataFrame, window: ReportWindow) -> DataFrame:
    """Per repository, new personal-account stars in every full week of the window (0 where none), numbered by ``frame``.

    Weeks run from Monday to Sunday, also over New Year. A week that the window only begins or ends in is left out:
    its few days would look like a slump.
    """
    start, as_of = (dt.date.fromisoformat(d[:10]) for d in (window.start, window.as_of))
    first = start + dt.timedelta(days=-start.weekday() % 7)
    weeks = max(0, ((as_of + dt.timedelta(days=1)) - first).days // 7)
    frame = F.floor(F.datediff("starred_at", F.lit(first)) / 7).cast("int") + 1
    new = (counters.user_stars(stars.where(F.col("starred_at") >= F.lit(first).cast("timestamp")), users).select("repo", "user_id", frame.alias("frame")).where(F.col("frame").between(1, weeks))
           .groupBy("repo", "frame").agg(F.count_distinct("user_id").alias("stars_new")))
    frames = F.explode(F.sequence(F.lit(1), F.lit(weeks)) if weeks else F.array().cast("array<int>"))
    grid = stars.select("repo").distinct().select("repo", frames.alias("frame"))
    return grid.join(new, ["repo", "frame"], "left").select("repo", "frame", F.coalesce("stars_new", F.lit(0)).cast("long").alias("stars_new"))


def forecast_stars(history: DataFrame, horizon: int, as_of) -> DataFrame:
    """Forecast each repository's weekly new stars for the ``horizon`` weeks that begin after ``as_of``.

    ``history`` ends with the last full week, so the week that ``as_of`` lies in is forecast too, but not returned.
    One group per repository, holding one row a week, fitted in the executors.
    """
    day = dt.date.fromisoformat(str(as_of)[:10])
    first_week = day + dt.timedelta(days=7 - day.weekday())
    fc = history.groupBy("repo").applyInPandas(_forecaster(horizon, int(day.weekday() < 6), first_week), FORECAST_SCHEMA)
    return fc.select("repo", "step", week_label("week_start").alias("period"), "stars_forecast")


def star_growth_forecast(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                         horizon: int = 8) -> DataFrame:
    """Forecast weekly new stars per repository for the weeks after the reporting window."""
    prepare(spark)
    history = weekly_star_history(read_table(spark, tables_dir, "stars"), read_table(spark, tables_dir, "users"),
                                  window)
    return forecast_stars(history, horizon, window.as_of)


def merge_features(prs: DataFrame, users: DataFrame) -> DataFrame:
    """Merged pull requests (current state) with model features and the label log1p(hours to merge)."""
    current = lifecycle.current_pull_requests(prs, ["repo"], ("user_id", "draft", "created_at", "merged_at"))
    merged = current.where(F.col("merged_at").isNotNull())
    kinds = users.select(F.col("id").alias("user_id"), F.coalesce("type", F.lit("unknown")).alias("author_type"))
    hours = (F.unix_timestamp("merged_at") - F.unix_timestamp("created_at")) / 3600.0
    return merged.join(kinds, "user_id", "left").select(
        "id", "repo", "user_id", "created_at", hours.alias("hours_to_merge"),
        F.log1p(F.greatest(hours, F.lit(0.0))).alias("label"),
        F.coalesce(F.col("draft").cast("string"), F.lit("unknown")).alias("draft_flag"),
        F.coalesce("author_type", F.lit("unknown")).alias("author_type"),
        F.hour("created_at").cast("double").alias("hour"),
        F.weekday("created_at").cast("double").alias("weekday"),
        (F.unix_timestamp("created_at") / F.lit(86400.0 * 365.25)).alias("years"),
    )


def _mean_of_others(data: DataFrame, key: str, name: str, prior_weight: float = 5.0, folds: int = 5) -> DataFrame:
    """Add ``name``: the smoothed mean label of the training rows with the same ``key``, without the row's own fold.

    Leaving out only a row's own label would give that label away, since the other labels of a busy author or a
    large repository have nearly the same mean for all its rows. Null keys, and keys without other rows, get the overall mean.
    """
    fold = F.when(F.col("split") == "train", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds)).cast("int")).otherwise(F.lit(folds))
    data = data.withColumn("_fold", fold)
    train = data.where(F.col("split") == "train")
    mu = train.agg(F.avg("label")).first()[0] or 0.0
    sums = train.where(F.col(key).isNotNull()).groupBy(key, "_fold").agg(F.sum("label").alias("s"), F.count("*").alias("n"))
    folded = sums.groupBy(key).agg(F.sum("s").alias("_s"), F.sum("n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_fold", F.struct("s", "n")))).alias("_own"))
    own = F.try_element_at("_own", F.col("_fold"))
    total, count = F.col("_s") - F.coalesce(own["s"], F.lit(0.0)), F.col("_n") - F.coalesce(own["n"], F.lit(0))
    mean = (total + F.lit(prior_weight * mu)) / (count + F.lit(prior_weight))
    return data.join(folded, key, "left").withColumn(name, F.coalesce(mean, F.lit(mu))).drop("_s", "_n", "_own", "_fold")


def fit_merge_time_model(features: DataFrame, holdout_fraction: float = 0.2, seed: int = 7):
    """Train on a seeded hash split of pull requests by id; the rest is held out.

    A split by id (not by time) avoids the bias of merged-only data, where
    the latest pull requests are over-represented by quick merges. Returns
    (predictions for every merged pull request with its split, fitted pipeline).
    """
    bucket = F.abs(F.xxhash64(F.col("id"), F.lit(seed))) % 1000
    tagged = features.withColumn("split", F.when(bucket >= int(holdout_fraction * 1000), "train").otherwise("test"))
    data = _mean_of_others(_mean_of_others(tagged, "user_id", "author_mean"), "repo", "repo_mean")
    stages = [
        StringIndexer(inputCols=["draft_flag", "author_type"], outputCols=["draft_i", "type_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["draft_i", "type_i"], outputCols=["draft_v", "type_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["draft_v", "type_v", "hour", "weekday", "years", "author_mean", "repo_mean"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=2, stepSize=0.05, lossType="absolute",
                     minInstancesPerNode=20, subsamplingRate=0.8, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).select(
        "id", "repo", "created_at", "hours_to_merge", "split",
        F.expm1(F.col("prediction")).alias("predicted_hours"), "label", F.col("prediction").alias("predicted_label"))
    return scored, model


def merge_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted hours to merge for every merged pull request, from a model trained on four fifths of them."""
    prepare(spark)
    features = merge_features(read_table(spark, tables_dir, "pull_requests"), read_table(spark, tables_dir, "users"))
    scored, _ = fit_merge_time_model(features)
    return scored.select("id", "repo", "created_at", "hours_to_merge", "predicted_hours", "split")


def holdout_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error on the log scale for the model and a train-mean baseline, per split."""
    mu = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    return scored.groupBy("split").agg(
        F.avg(F.abs(F.col("label") - F.col("predicted_label"))).alias("model_mae"),
        F.avg(F.abs(F.col("label") - F.lit(mu))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )


__all__ = ["star_growth_forecast", "merge_time_model", "holt_forecast", "fitted_forecast", "forecast_stars", "holdout_error",
           "fit_merge_time_model", "merge_features", "weekly_star_history"]
