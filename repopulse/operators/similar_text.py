"""Pairs of short texts that are spelled almost alike."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(names: DataFrame, column: str) -> DataFrame:
    """All pairs of different values at most one edit apart, ASCII case aside: ``a`` < ``b`` in binary order, and ``edits``.

    ``names`` holds each value once, and none is null or empty. An edit inserts, deletes or replaces a code point.
    Two values are one replacement apart if they are equal but for one place, and one insertion
    apart if one without a character is the other. So values meet by the hash of what is left without a
    character: only values that belong together meet, whichever parts are common among all of them.
    """
    folded = names.select(F.col(column).alias("name"), F.translate(column, string.ascii_uppercase, string.ascii_lowercase).alias("folded"))
    at = folded.select("*", F.explode(F.sequence(F.lit(1), F.char_length("folded"))).alias("at"))
    left_out = at.select("name", "folded", "at", F.expr("substring(folded, 1, at - 1)").alias("before"), F.expr("substring(folded, at + 1)").alias("after"))
    whole = folded.select("name", "folded", F.xxhash64("folded").alias("key"))
    replaced = left_out.select("name", "folded", F.xxhash64("at", "before", "after").alias("key"))
    shorter = left_out.select("name", "folded", F.xxhash64(F.concat("before", "after")).alias("key"))
    alike = whole.union(replaced)
    one = alike.select("key", F.col("name").alias("x"), F.col("folded").alias("x_folded"))
    other = alike.withColumn("shorter", F.lit(False)).union(shorter.withColumn("shorter", F.lit(True)))
    met = one.join(other, "key").where("shorter or x < name")
    edits = F.levenshtein("x_folded", "folded", 1)  # -1 beyond one edit, where only the hashes were equal
    return (met.select(F.least("x", "name").alias("a"), F.greatest("x", "name").alias("b"), edits.alias("edits"))
            .where("edits >= 0 and a < b").dropDuplicates(["a", "b"]))
