"""Calendar spines: the days and periods a report covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.periods import as_date, spine_labels


def day_spine(spark: SparkSession, start, as_of) -> DataFrame:
    """One row per day from ``start`` to ``as_of``, both included.

    If ``start`` is after ``as_of`` the only row is ``start``.
    """
    first, last = as_date(start), as_date(as_of)
    last = max(first, last)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def period_spine(spark: SparkSession, start, as_of, grain: str) -> DataFrame:
    """Distinct period labels of the days from ``start`` to ``as_of``, numbered ``frame`` 1, 2, ... in label order."""
    return spark.range(1).select(F.posexplode(spine_labels(start, as_of, grain)).alias("pos", "period")).select(
        "period", (F.col("pos") + 1).cast("int").alias("frame")
    )


def keyed_spine(key_rows: DataFrame, keys: Sequence[str], start, as_of, grain: str) -> DataFrame:
    """Every spine period for every row of ``key_rows`` (distinct key values).

    The spine is attached to each key row by a generator, with no join: the
    output is (keys x periods) and is produced where the key rows already are.
    """
    keys = list(keys)
    if not keys:
        return period_spine(key_rows.sparkSession, start, as_of, grain)
    return key_rows.select(*keys, F.posexplode(spine_labels(start, as_of, grain)).alias("pos", "period")).select(
        *keys, "period", (F.col("pos") + 1).cast("int").alias("frame")
    )


def broadcast_spine(spine: DataFrame) -> DataFrame:
    """Hint a broadcast of a spine whose size is bounded by its date range: one row a day at most."""
    return F.broadcast(spine)
