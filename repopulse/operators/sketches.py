"""Approximate and exact distribution statistics that stay distributed.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
keep an exact list of hashes while a group is small; quantiles use Spark's
Greenwald-Khanna ``percentile_approx`` or an exact nearest-rank search over
value counts; heavy hitters use mergeable per-partition summaries.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.session import shared_dir


def _qname(q: float) -> str:
    return f"q{round(q * 100)}"


def approx_distinct(col: str, lg_config_k: int = 12) -> Column:
    """Estimated distinct non-NULL values; relative standard error about ``1.04 / 2**(lg_config_k / 2)``.

    Small groups stay in the sketch's exact list mode, so their estimate is
    the true count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("double")


def nearest_rank_quantiles(values: DataFrame, value: str, quantiles: Sequence[float],
                           keys: Sequence[str]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest value with at least ``ceil(q * n)`` values <= it.

    Values (finite numbers) are first reduced to (group, value, count), so repeats cost one row. Counts of
    ranges of values, a few hundred in a group, tell which ranges hold the quantiles; only those are
    sorted, each on its own, so a group with a third of all rows is never one task.
    """
    keys = list(keys)
    reach = (F.signum(value) * F.floor(F.log1p(F.abs(F.col(value))) * 16)).cast("int")  # never falls as the value grows
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", reach)
    w_run = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in")).select(
        *keys, "_range", (F.sum("_in").over(w_run) - F.col("_in")).alias("_before"), "_in", F.sum("_in").over(Window.partitionBy(*keys)).alias("_n"))
    needs = [F.ceil(F.lit(q) * F.col("_n")) for q in quantiles]
    holds = functools.reduce(operator.or_, [(need > F.col("_before")) & (need <= F.col("_before") + F.col("_in")) for need in needs])
    own = [*keys, "_range"]
    found = ranges.where(holds).select(*(F.col(k).alias(f"_at_{k}") for k in own), "_before", "_n")
    near = counts.join(found, functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in own]))
    w_value = Window.partitionBy(*own).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_cum", F.col("_before") + F.sum("_c").over(w_value))
    return ranked.groupBy(*keys).agg(F.first("_n").alias("n"), *(
        F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(_qname(q)) for q, need in zip(quantiles, needs)))


def approx_quantiles(values: DataFrame, value: str, quantiles: Sequence[float], keys: Sequence[str],
                     accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per group with rank error at most ``n / accuracy``."""
    keys = list(keys)
    arr = F.percentile_approx(value, list(quantiles), accuracy)
    out = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return out.select(*keys, "n", *[F.col("_qs")[i].alias(_qname(q)) for i, q in enumerate(quantiles)])


_SUMMARY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("threshold", T.LongType()),
])


def _partition_summary(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for b in batches:
            c = b["item"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.sort_values(ascending=False)
        kept = counts.iloc[:capacity]
        threshold = int(counts.iloc[capacity]) if len(counts) > capacity else 0
        yield pd.DataFrame({"item": kept.index.astype(str), "count": kept.values.astype("int64"),
                            "threshold": threshold})
        yield pd.DataFrame({"item": [None], "count": [0], "threshold": [threshold]})
    return summarise


def heavy_hitters(items: DataFrame, item: str, epsilon: float = 0.001, top: int = 20) -> DataFrame:
    """Upper-bound counts of the most frequent items, within ``epsilon * N`` of the truth.

    Each partition keeps its ``1 / epsilon`` largest item counts and the
    largest count it dropped (its threshold); summaries are merged with an
    aggregation. An item's estimate adds, for every partition that dropped
    it, that partition's threshold, so it never underestimates, and the
    thresholds sum to at most ``epsilon * N``. Any item with at least
    ``epsilon * N`` occurrences in total is in some partition's summary.
    """
    capacity = max(1, math.ceil(1.0 / epsilon))
    shared_dir(items.sparkSession)
    summaries = items.select(F.col(item).cast("string").alias("item")).mapInPandas(
        _partition_summary(capacity), _SUMMARY
    ).checkpoint()  # small, and read twice
    thresholds = summaries.where(F.col("item").isNull()).agg(F.sum("threshold").alias("_all"))
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.sum("count").alias("_present"), F.sum("threshold").alias("_covered"))
    estimate = F.col("_present") + F.col("_all") - F.col("_covered")
    return (
        merged.crossJoin(F.broadcast(thresholds))
        .select(F.col("item").alias(item), estimate.cast("double").alias("estimate"))
        .orderBy(F.desc("estimate"), F.asc(item))
        .limit(top)
    )
