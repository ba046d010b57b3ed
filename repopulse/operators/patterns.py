"""Courses that many histories share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_PATTERN = 2**31 - 1
LOCAL_ITEMS = 1_000_000


def frequent_courses(events: DataFrame, key: str, order: list[str], item: str, least_share: float) -> DataFrame:
    """Every sequence of items that at least ``least_share`` of all histories contain in that order, gaps allowed.

    A history is the ``item`` values of one ``key`` by ``order``, which must be unique within it. Returns ``pattern``,
    ``histories`` and ``share``. Patterns grow from those already found frequent, and only what
    follows a pattern is searched on, so the work depends on what is common and not on what is possible. Equal histories
    are kept apart, since each counts.
    """
    histories = events.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order, F.col(item).alias("__item")))).alias("found")).select(
        F.transform("found", lambda e: F.array(e["__item"])).alias("sequence")).persist()
    total = histories.count()
    if not total:
        return histories.select(F.array().cast("array<string>").alias("pattern"), F.lit(0).cast("bigint").alias("histories"), F.lit(0.0).alias("share"))
    found = PrefixSpan(minSupport=least_share, maxPatternLength=LONGEST_PATTERN, maxLocalProjDBSize=LOCAL_ITEMS, sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    return found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("histories"), (F.col("freq") / total).alias("share")).where(
        F.col("histories") >= least_share * total)
