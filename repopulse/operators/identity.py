"""Author identities: organisation matching, name aliases and identity clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.graph import connected_components

ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Address patterns (SQL LIKE, ASCII case ignored) that identify the organisation's people.
ORG_EMAIL_PATTERNS = ("%quarrywork.example", "%quarry%")
#: Over how many tasks the identities of one name are spread; a third of all may share one.
NAME_PARTS = 32


def match_emails(authors: DataFrame, patterns: Sequence[str] = ORG_EMAIL_PATTERNS) -> DataFrame:
    """Identities whose whole email address matches any pattern, ignoring ASCII case.

    NULL or empty addresses never match.
    """
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col("email").ilike(p)
    return authors.where(F.col("email").isNotNull() & (F.col("email") != "") & cond).select("id", "name", "email")


def _spread_by_name(authors: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Join on the exact ``name``, with the identities of each name spread over ``NAME_PARTS`` tasks.

    ``names`` has a row for each different name, which is copied for every part. Null names never match.
    """
    part = F.pmod(F.xxhash64("id", "email"), F.lit(NAME_PARTS)).cast("int")
    copies = names.where(F.col("name").isNotNull()).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))))
    return authors.select("id", "name", "email", part.alias("_part")).join(copies, ["name", "_part"], how)


def author_aliases(authors: DataFrame, matches: DataFrame) -> DataFrame:
    """Every identity sharing its exact name with a matched identity, once per match.

    One hop, duplicates kept; NULL names never match. The matched side is reduced to a count per name
    before the join, so a name shared by many matches costs one row, and each identity is
    repeated by that count afterwards.
    """
    per_name = matches.groupBy("name").agg(F.count(F.lit(1)).alias("_k"))
    joined = _spread_by_name(authors, per_name, "inner")
    return joined.select("id", "name", "email", F.explode(F.array_repeat(F.lit(1), F.col("_k").cast("int")))).select(
        "id", "name", "email"
    )


def org_identities(authors: DataFrame, patterns: Sequence[str] = ORG_EMAIL_PATTERNS) -> DataFrame:
    """Distinct ids of the organisation's identities: email matches and their name aliases."""
    names = match_emails(authors, patterns).select("name").distinct()
    return _spread_by_name(authors, names, "left_semi").select("id").distinct()


def identity_links(authors: DataFrame) -> DataFrame:
    """Edges from each identity to the attributes it shares: exact name, email with A-Z lower-cased.

    The graph is bipartite (identities and attribute values), so a name used
    by many identities adds one edge per identity rather than all pairs.
    """
    name = F.when(F.col("name").isNotNull() & (F.col("name") != ""), F.concat(F.lit("n:"), F.col("name")))
    email = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.concat(F.lit("e:"), F.translate("email", ASCII_CAPITALS, ASCII_CAPITALS.lower())))
    return authors.select("id", F.explode(F.array_compact(F.array(name, email))).alias("attr"))


def identity_clusters(authors: DataFrame) -> DataFrame:
    """Connected components of identities linked by shared names or emails, over any number of hops.

    ``cluster_id`` is the smallest id of the component, ``cluster_size`` its number of identities.
    """
    ids = authors.select("id").distinct()
    links = identity_links(authors).select(F.concat(F.lit("a:"), "id").alias("identity"), "attr")  # "a:" sorts before attributes
    found = connected_components(links, "identity", "attr").where(F.col("node").startswith("a:")).select(
        F.substring("node", 3, 2**31 - 1).alias("id"), F.substring("component", 3, 2**31 - 1).alias("cluster_id"))
    labels = ids.join(found, "id", "left").select("id", F.coalesce("cluster_id", "id").alias("cluster_id")).checkpoint()
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()  # so that the join can split a hot cluster
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
