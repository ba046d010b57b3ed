"""The append-only download-counter snapshot log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_snapshot(rows: DataFrame, fetched_at: Column | str) -> DataFrame:
    """Stamp every row of a fetch with one UTC time and its date partition."""
    ts = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return rows.withColumn("fetched_at", ts).withColumn("fetch_date", F.to_date("fetched_at"))


def append_snapshot(stamped: DataFrame, path: str) -> None:
    """Append stamped rows to the log at ``path``, partitioned by fetch date; created if absent.

    No deduplication: appending the same fetch twice keeps both copies.
    """
    stamped.write.mode("append").partitionBy("fetch_date").parquet(path)
