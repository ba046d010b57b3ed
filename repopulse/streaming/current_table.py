"""Keyed result tables that streaming queries keep up to date.

A streaming aggregation in update mode emits, per micro-batch, the new value of every key that
changed. ``CurrentTable`` merges these into a table with one row per key.
"""

from __future__ import annotations

import functools
import operator
import time
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schemas import TABLES
from repopulse.sources.tables import table_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema, files in arrival order.

    ``<tables_dir>/<name>.parquet`` may be a folder that files arrive in, or a single file. A stream takes
    a plain path for a folder, so the path is given as a pattern that only it matches.
    """
    path = table_path(tables_dir, name)
    path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class CurrentTable:
    """A table below ``root`` with one row per ``key``, in ``parts`` parts by hash of the key.

    A batch rewrites the parts that hold its keys, and then names them in a small index; the newest version of
    each part counts. A batch that is tried again replaces its own versions, so a restart from the
    checkpoint neither loses nor repeats changes. Null is a key like any other.
    """

    def __init__(self, root: str, key: Sequence[str], schema: str | T.StructType, parts: int = 32):
        self.root, self.key, self.schema, self.parts = root, list(key), schema, parts

    def _read(self, spark: SparkSession, earlier_than: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        try:
            index = spark.read.schema("part int, batch bigint").parquet(f"{self.root}/index")
        except AnalysisException:  # no batch yet
            return spark.createDataFrame([], self.schema)
        if earlier_than is not None:
            index = index.where((F.col("batch") < earlier_than) & F.col("part").isin(list(parts)))
        newest = index.groupBy("part").agg(F.max("batch").alias("batch")).collect()  # a row per part
        if not newest:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.root}/versions/batch={r.batch}/part={r.part}" for r in newest))

    def next_batch(self, spark: SparkSession) -> int:
        """A number above those of all finished batches, and new in every run, for tables that no stream numbers."""
        try:
            last = spark.read.schema("part int, batch bigint").parquet(f"{self.root}/index").agg(F.max("batch")).first()[0]
        except AnalysisException:  # no batch yet
            last = None
        return max(time.time_ns(), (last or 0) + 1)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int").alias("part")
        batch.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")  # computed once, used three times
        changes = spark.read.schema(self.schema).parquet(f"{self.root}/changes/batch={batch_id}")
        touched = [r.part for r in changes.select(part).distinct().collect()]
        if touched:
            changed = changes.select(*(F.col(k).alias(f"__{k}") for k in self.key))
            same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in self.key]
            kept = self._read(spark, batch_id, touched).join(changed, functools.reduce(operator.and_, same), "left_anti")
            merged = kept.unionByName(changes).select("*", part).hint("rebalance", "part")
            merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/versions/batch={batch_id}")
            spark.createDataFrame([(p,) for p in touched], "part int").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """All rows; none before the first batch."""
        return self._read(spark)


def run_until_drained(query_df: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``, and state on the executors' disks."""
    query_df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
