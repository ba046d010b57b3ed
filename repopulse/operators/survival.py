"""How long items last, when some of them have not ended yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def lasting_share(items: DataFrame, keys: Sequence[str], days: Sequence[int], prefix: str) -> DataFrame:
    """Per group of ``keys``, the share of items that last longer than each number of days (product-limit estimate).

    ``items`` has ``age`` (whole seconds, 0 or more) and ``ended``; an item that has not ended counts as
    lasting up to its age, and no longer. Items of one age are counted before the running sum, and
    all beyond the last day are one row, so a group has at most one row per second of that span,
    however many items it holds.
    """
    last = max(days) * DAY + 1
    ages = (items.groupBy(*keys, F.least("age", F.lit(last)).alias("age"))
            .agg(F.count_if("ended").alias("ended"), F.count("*").alias("items")))
    older = Window.partitionBy(*keys).orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    steps = ages.withColumn("lasts", 1 - F.col("ended") / F.sum("items").over(older))

    def share(n: int) -> Column:
        return F.coalesce(F.product(F.when((F.col("age") <= n * DAY) & (F.col("ended") > 0), F.col("lasts"))), F.lit(1.0))

    return steps.groupBy(*keys).agg(F.sum("items").alias("items"), F.sum("ended").alias("ended_by_last_day"), *(share(n).alias(f"{prefix}{n}d") for n in days))
