"""Reproducible shuffling of a table into shards, with DataFrame functions alone.

Every row gets a global number, and a Feistel network permutes the numbers 0 to n-1. Row number
i goes to shard ``p(i) % shards``, slot ``p(i) // shards``, so shard sizes differ by one row at
most, and the place of any row number can be computed without reading the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROUNDS = 4
NUMBERING_BUCKETS = 8192


def number_rows(df: DataFrame, keys: list[str], into: str = "row_number") -> DataFrame:
    """Add a gapless number from 0 that depends on the keys alone, not on files or partitions.

    Rows are dealt into a fixed number of hash buckets; a row's number is the count of rows in
    earlier buckets plus its rank by key in its own. The keys should tell nearly all rows apart:
    copies of one key are ranked by one task, in any order. A column named ``into`` is replaced.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_BUCKETS))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(bucket.alias("__bucket")).count()
              .select("__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy(*keys))
    return (df.withColumn("__bucket", bucket).withColumn("__rank", rank)
            .join(F.broadcast(starts), "__bucket")  # one row per bucket
            .withColumn(into, F.col("__start") + F.col("__rank") - 1).drop("__bucket", "__start", "__rank"))


def _feistel(number: Column, side: int, seed: int) -> Column:
    """A permutation of 0 to side*side-1: the number's two digits in base ``side`` pass the rounds."""
    keys = F.array(*(F.lit(seed * 1_000_003 + i) for i in range(ROUNDS)))
    width = F.lit(side).cast("long")
    halves = F.struct(F.call_function("div", number, width).alias("left"), F.pmod(number, width).alias("right"))

    def turn(pair: Column, key: Column) -> Column:
        moved = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], key), width), width)
        return F.struct(pair["right"].alias("left"), moved.alias("right"))

    return F.aggregate(keys, halves, turn, lambda pair: pair["left"] * width + pair["right"])


def _longest_walk(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """How often the network must be applied at most until a number lies below ``rows`` again.

    Only the fewer than 2*side+1 numbers from ``rows`` up can prolong a walk, so these are walked
    until no more of them come back; the others go round among themselves, and no walk meets them.
    """
    walks, outside, left = 1, spark.range(rows, side * side), side * side - rows
    while left:
        outside = outside.select(_feistel(F.col("id"), side, seed).alias("id")).where(F.col("id") >= rows)
        before, left, walks = left, outside.count(), walks + 1
        if left == before:
            break
    return walks


def permute(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """Where row ``number`` of ``rows`` stands after the shuffle of this seed: a permutation of 0 to rows-1."""
    if rows < 2:
        return number
    side = math.isqrt(rows - 1) + 1
    steps = F.array(*(F.lit(i) for i in range(_longest_walk(spark, rows, side, seed))))
    return F.aggregate(steps, number, lambda at, step: F.when((step == 0) | (at >= rows), _feistel(at, side, seed)).otherwise(at))


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard) to every row.

    The same keys, seed and shard count give the same places in every run. Null keys sort first;
    an empty table stays empty; columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(df, keys, "__row")
    place = permute(df.sparkSession, F.col("__row"), df.count(), seed)
    return (numbered.withColumn("__place", place)
            .withColumn("shard", F.pmod("__place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.call_function("div", F.col("__place"), F.lit(shards).cast("long")))
            .drop("__row", "__place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["doc_id"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
