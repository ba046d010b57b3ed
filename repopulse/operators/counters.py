"""Stars and download counters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.periods import as_date, period_label

# Checksum files are not installable assets; matched anywhere in the name, any ASCII case.
CHECKSUM_PATTERN = "%SHA256SUMS%"


def exclude_assets(assets: DataFrame, pattern: str = CHECKSUM_PATTERN) -> DataFrame:
    """Drop assets whose name matches the ``LIKE`` pattern, ignoring ASCII case."""
    return assets.where(~F.col("asset_name").ilike(pattern))


def user_stars(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Stars from known accounts of type exactly ``User``.

    A left-semi join: it only filters, never adds rows. The users side is a
    dimension whose size is not bounded by the query, so the join strategy is
    left to AQE's runtime size check rather than forced to broadcast.
    """
    people = users.where(F.col("type") == F.lit("User")).select(F.col("id").alias("_uid"))
    return stars.join(people, stars["user_id"] == people["_uid"], "left_semi")


def within_spine(df: DataFrame, ts: str, grain: str, start, as_of) -> DataFrame:
    """Rows whose period of ``ts`` is a spine period.

    A generous time range (pushed into the scan) removes most rows; the exact
    test is on the label, since spine labels are contiguous in label order.
    """
    first, last = as_date(start), max(as_date(start), as_date(as_of))
    margin = 7 if grain == "weekly" else 31
    lo = dt.datetime.combine(first - dt.timedelta(days=margin), dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=margin + 1), dt.time())
    p = period_label(ts, grain)
    # Labels of literal dates fold to constants at planning time.
    first_label = period_label(F.lit(first), grain)
    last_label = period_label(F.lit(last), grain)
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)) & (p >= first_label) & (p <= last_label))


def stars_new(stars: DataFrame, grain: str, start, as_of, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct starring accounts per spine period; periods without stars have no row."""
    keys = list(keys)
    return (
        within_spine(stars, "starred_at", grain, start, as_of)
        .select(*keys, period_label("starred_at", grain).alias("period"), "user_id")
        .groupBy(*keys, "period")
        .agg(F.count_distinct("user_id").alias("stars_new"))
    )


def running_total(series: DataFrame, value: str, total: str, keys: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value`` over each key's periods in label order.

    Input is period-sized (one row per key and period), so each window
    partition holds one key's periods.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn(total, F.sum(value).over(w).cast("long"))


def counter_peaks(assets: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Highest reading per period and asset name, across releases (same names collapse)."""
    keys = list(keys)
    return (
        assets.select(*keys, period_label("fetched_at", grain).alias("period"), "asset_name", "download_count")
        .groupBy(*keys, "period", "asset_name")
        .agg(F.max("download_count").alias("peak"))
    )


def downloads_total(peaks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Download level per period: the sum of the asset names' peaks."""
    keys = list(keys)
    return peaks.groupBy(*keys, "period").agg(F.sum("peak").cast("long").alias("total"))


def downloads_by_release(assets: DataFrame, grain: str, keys: Sequence[str] = ("repo",)) -> DataFrame:
    """Download level per release and period: sum over its asset names of their peak."""
    keys = list(keys)
    peaks = (
        assets.select(*keys, "release_name", "asset_name", period_label("fetched_at", grain).alias("period"),
                      "download_count")
        .groupBy(*keys, "release_name", "asset_name", "period")
        .agg(F.max("download_count").alias("peak"))
    )
    return peaks.groupBy(*keys, "release_name", "period").agg(F.sum("peak").cast("long").alias("total"))


def daily_increments(assets: DataFrame, keys: Sequence[str] = ("repo",)) -> DataFrame:
    """Daily downloads per counter from cumulative readings.

    A counter is (keys, release, asset). The day's level is its highest
    reading; the increase is the level minus the previous reading day's level,
    or the level itself after a restart (negative difference); NULL on the
    first day. Days are reduced to one row each before the window, so a
    partition holds one counter's reading days.
    """
    keys = list(keys)
    counter = [*keys, "release_name", "asset_name"]
    daily = (
        assets.select(*counter, F.to_date("fetched_at").alias("day"), "download_count")
        .groupBy(*counter, "day")
        .agg(F.max("download_count").alias("level"))
    )
    w = Window.partitionBy(*counter).orderBy("day")
    diff = F.col("level") - F.lag("level").over(w)
    return daily.withColumn(
        "increase", F.when(diff.isNull(), F.lit(None)).when(diff < 0, F.col("level")).otherwise(diff).cast("long")
    )
