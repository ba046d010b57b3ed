"""Mixing sources of text to target weights, with DataFrame functions alone.

A source's target divided by its size is the number of times its documents are repeated. Each
document is taken as often as the whole part says, and once more with the fraction as its chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.batches import read_table
from repopulse.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
DRAWS = 32
MOST_SOURCES_BROADCAST = 100_000


def count_words(text: str) -> Column:
    """The number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``): its share of the sum of all sizes.

    Sources in code-point order, null last, take the weights in turn. No target exceeds
    ``most_repeats`` (1 at least) times its source's size; what is above goes to the others by weight.
    One task sorts the sources, a row of three values each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("__weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn("__cap", F.col("source_size") * float(most_repeats))
    # Sources fill up in the order of cap / weight. The level is what one unit of weight gets once all before
    # a source are full: it rises up to the first source that isn't filled, and falls after it.
    filling = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))) / F.sum("__weight").over(later)
    return (weighed.withColumn("__level", level)
            .withColumn("target", F.least("__cap", F.max("__level").over(everything) * F.col("__weight")))
            .drop("__weight", "__cap", "__level"))


def _copies(rate: Column, key: Column, draw: Column) -> Column:
    """The whole part of the rate, and one more if the key's hash for this draw falls below the fraction."""
    chance = F.shiftrightunsigned(F.xxhash64(key, draw), 11) / F.lit(2.0 ** 53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def count_copies(docs: DataFrame, keys: list[str], weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    Of ``DRAWS`` equally good seeds, each source gets the one that brings it nearest to its target,
    so that a few long documents don't carry it away. The same keys, texts and seed give the same
    copies in every run; rows with equal keys are taken equally often. A null text has size 0, a
    null source is a source, a source without words has target 0 and no copies, and an empty table
    stays empty. Existing columns of the four names are replaced.
    """
    shared_dir(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), *keys)
    sizes = docs.select("source", key.alias("key"), count_words("text").alias("size")).checkpoint()
    targets = share_out(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).checkpoint()
    few = rates.count() <= MOST_SOURCES_BROADCAST

    def with_source(df: DataFrame, found: DataFrame) -> DataFrame:
        found = found.withColumnRenamed("source", "__source")
        return df.join(F.broadcast(found) if few else found, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(i))).alias(f"taken{i}") for i in range(DRAWS)]
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("by"), F.lit(i).alias("draw")) for i in range(DRAWS)))
    drawn = with_source(sizes, rates).groupBy("source", "source_size", "target", "rate").agg(*taken)
    best = drawn.select("source", "source_size", "target", F.col("rate").alias("__rate"), F.array_min(misses)["draw"].alias("__draw")).checkpoint()
    plain = docs.drop("size", "source_size", "target", "copies")
    return (with_source(plain.withColumn("size", count_words("text")), best)
            .withColumn("copies", _copies(F.col("__rate"), key, F.col("__draw"))).drop("__rate", "__draw"))


def mix(docs: DataFrame, keys: list[str], weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mixed documents, with all their columns: each stands there once per copy, numbered from 1 in ``copy``."""
    packed = docs.select(F.struct(*docs.drop("copy").columns).alias("__document"), *{"source", "text", *keys})
    counted = count_copies(packed, keys, weights, most_repeats, seed).where("copies > 0")
    return counted.select("__document.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return count_copies(docs, ["doc_id"]).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
