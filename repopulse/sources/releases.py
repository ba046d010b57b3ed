"""Saved release-API responses: validation and flattening into asset readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schemas import RESPONSE_BODY

# The collector requests the newest 100 releases and the first 100 assets of each.
RELEASE_CAP = 100
ASSET_CAP = 100


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response with the parsed ``data`` or the reason it was rejected.

    A response is rejected (``data`` NULL, ``error`` set) when the status is
    not 200, the body is not valid JSON, the body carries a non-empty
    ``errors`` array (the first message is the error, even next to data), or
    ``data`` is NULL or missing. The body is parsed as the first of two elements
    of an array, the second being an end mark, so text after the document makes it invalid.
    """
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"__end":true}]')), T.ArrayType(RESPONSE_BODY),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    valid_json = F.coalesce((F.size("_all") == 2) & F.get("_all", F.lit(1))["__end"], F.lit(False))
    first = F.get(F.col("_p.errors"), 0)
    first_error = F.coalesce(F.get_json_object(first, "$.message"), first)
    has_errors = F.coalesce(F.size(F.col("_p.errors")) > 0, F.lit(False))
    error = (
        F.when(F.col("status") != 200, F.concat(F.lit("unexpected status "), F.col("status").cast("string")))
        .when(~valid_json, F.lit("response body is not valid JSON"))
        .when(has_errors, F.coalesce(first_error, F.lit("response reported an error")))
        .when(F.col("_p.data").isNull(), F.lit("response has no data"))
    )
    others = [c for c in responses.columns if c not in ("status", "body")]
    return (
        responses.withColumn("_all", F.when(F.col("status") == 200, parsed)).withColumn("_p", F.get("_all", F.lit(0)))
        .withColumn("error", error)
        .select(*others, "status", F.when(F.col("error").isNull(), F.col("_p.data")).alias("data"), "error")
    )


def flatten_release_assets(parsed: DataFrame, releases: int | None = RELEASE_CAP,
                           assets: int | None = ASSET_CAP) -> DataFrame:
    """One row per asset of the accepted responses, releases and assets in body order.

    Only the first ``releases`` releases and the first ``assets`` assets of
    each are kept (``None`` lifts a cap). NULL names become ``""``, a missing
    count 0; a release without assets gives no row. Narrow transformations
    only: no shuffle.
    """
    others = [c for c in parsed.columns if c not in ("status", "data", "error")]
    rel = F.col("data.repository.releases.nodes")
    if releases is not None:
        rel = F.slice(rel, 1, releases)
    per_release = parsed.where(F.col("error").isNull()).select(*others, F.explode(rel).alias("_r"))
    nodes = F.col("_r.releaseAssets.nodes")
    if assets is not None:
        nodes = F.slice(nodes, 1, assets)
    return per_release.select(*others, F.coalesce(F.col("_r.name"), F.lit("")).alias("release_name"),
                              F.explode(nodes).alias("_a")).select(
        *others,
        "release_name",
        F.coalesce(F.col("_a.name"), F.lit("")).alias("asset_name"),
        F.coalesce(F.col("_a.downloadCount"), F.lit(0)).cast("long").alias("download_count"),
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    others = [c for c in parsed.columns if c not in ("status", "data", "error")]
    return parsed.where(F.col("error").isNotNull()).select(*others, "error")
