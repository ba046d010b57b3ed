"""The extract job: saved release-API responses to the download-counter snapshot log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import output_dir, prepare
from repopulse.sources.releases import flatten_release_assets as flatten
from repopulse.sources.releases import parse_responses as parse
from repopulse.sources.releases import rejected_responses
from repopulse.sources.snapshots import append_snapshot, stamp_snapshot
from repopulse.sources.tables import read_table

SNAPSHOT_COLUMNS = ["repo", "release_name", "asset_name", "download_count", "fetched_at"]


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved response with its parsed payload or the reason it was rejected."""
    prepare(spark)
    return parse(read_table(spark, tables_dir, "release_responses"))


def flatten_release_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per asset of accepted responses: first 100 releases, first 100 assets each."""
    prepare(spark)
    return flatten(parse(read_table(spark, tables_dir, "release_responses")))


def flatten_release_assets_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per asset of accepted responses, with no cap on releases or assets."""
    prepare(spark)
    return flatten(parse(read_table(spark, tables_dir, "release_responses")), releases=None, assets=None)


def snapshot_batch(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stamped asset readings, rejected responses) of a set of responses."""
    parsed = parse(responses)
    rows = stamp_snapshot(flatten(parsed), F.col("requested_at"))
    return rows.select(*SNAPSHOT_COLUMNS, "fetch_date"), rejected_responses(parsed)


def ingest_release_downloads(spark: SparkSession, tables_dir: str, snapshots: str | None = None,
                             errors: str | None = None) -> DataFrame:
    """Validate responses, flatten capped assets, append them to the snapshot log.

    Rejected responses are appended to an error table. Returns the appended
    batch. Appending the same responses again appends them again.
    """
    prepare(spark)
    snapshots = snapshots or output_dir(spark, "download-snapshots", source=tables_dir)
    errors = errors or output_dir(spark, "download-snapshot-errors", source=tables_dir)
    rows, rejected = snapshot_batch(read_table(spark, tables_dir, "release_responses"))
    append_snapshot(rows, snapshots)
    rejected.write.mode("append").parquet(errors)
    return rows.select(*SNAPSHOT_COLUMNS)
