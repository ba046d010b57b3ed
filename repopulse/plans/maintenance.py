"""Table maintenance jobs: typed loads, de-duplication, current-state merges, quarantine.

Written tables go below the shared folder (``spark.checkpoint.dir``) unless a
path is given. Writes use the ``rebalance`` hint on the partition column, so
AQE sizes output files and splits a hot repository over several tasks
instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.lifecycle import lifecycle_violations, violates_any
from repopulse.operators.state import current_state, distinct_rows
from repopulse.schemas import TABLES
from repopulse.session import output_dir, prepare
from repopulse.sources.tables import load_activity, read_table, table_path
from repopulse.streaming.current_table import CurrentTable

ACTIVITY_EXPORTS = ("commits", "raw_authors", "users", "stars", "issues", "pull_requests", "assets")


def _write_partitioned(df: DataFrame, path: str, partition: str | None, mode: str = "overwrite") -> None:
    writer_df = df.hint("rebalance", partition) if partition else df
    writer = writer_df.write.mode(mode)
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def _read_written(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = TABLES[table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_activity_exports(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet",
                          tables=ACTIVITY_EXPORTS) -> DataFrame:
    """Load each activity table with its declared schema and write it typed, partitioned by repo.

    Earlier output is replaced. Returns one row per table with the rows read
    from the source and the rows found in the written table when read back.
    """
    prepare(spark)
    root = out or output_dir(spark, "typed-tables", source=tables_dir)
    counts = []
    for name in tables:
        src = load_activity(spark, table_path(tables_dir, name, fmt), name, fmt)
        target = f"{root}/{name}"
        _write_partitioned(src, target, "repo" if "repo" in src.columns else None)
        written = _read_written(spark, target, name)
        counts.append(src.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"),
                                                                    F.col("n").alias("rows_read"),
                                                                    F.lit(None).cast("long").alias("rows_written")))
        counts.append(written.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"),
                                                                        F.lit(None).cast("long").alias("rows_read"),
                                                                        F.col("n").alias("rows_written")))
    combined = counts[0]
    for c in counts[1:]:
        combined = combined.unionByName(c)
    return combined.groupBy("table").agg(F.max("rows_read").alias("rows_read"),
                                         F.max("rows_written").alias("rows_written"))


def dedupe_commits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per (repo, sha), written partitioned by repo; forks keep one row per repository."""
    prepare(spark)
    target = out or output_dir(spark, "commits-deduplicated", source=tables_dir)
    commits = read_table(spark, tables_dir, "commits")
    _write_partitioned(distinct_rows(commits, ["repo", "sha"]), target, "repo")
    return _read_written(spark, target, "commits")


def dedupe_stars(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per (repo, user_id), written partitioned by repo."""
    prepare(spark)
    target = out or output_dir(spark, "stars-deduplicated", source=tables_dir)
    stars = read_table(spark, tables_dir, "stars")
    _write_partitioned(distinct_rows(stars, ["repo", "user_id"]), target, "repo")
    return _read_written(spark, target, "stars").select("repo", "user_id", "starred_at")


def merge_current_state(spark: SparkSession, updates: DataFrame, root: str, table: str,
                        id_col: str = "id", version_col: str = "updated_at") -> None:
    """Upsert ``updates`` into the current-state table at ``root``; the newer ``version_col`` wins.

    Only updates that are newer than the table's own row are merged, and only the parts of the table that
    hold their ids are written again. A merge that fails leaves the table as it was, and merging the
    same rows again changes nothing. One merge into a table runs at a time.
    """
    current = CurrentTable(root, [id_col], TABLES[table])
    known = current.current(spark).select(F.col(id_col).alias("_id"), F.col(version_col).alias("_version"))
    newest = current_state(updates.select(*TABLES[table].fieldNames()), id_col, version_col).select(*TABLES[table].fieldNames())
    newer = newest.join(known, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_version") >= F.col(version_col)), "left_anti")
    current.write_batch(newer, current.next_batch(spark))


def read_current_state(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row per id; none before the first merge."""
    return CurrentTable(root, ["id"], TABLES[table]).current(spark)


def merge_issue_fetches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every issue fetch into the current-state issue table of this input: one row per id."""
    prepare(spark)
    root = root or output_dir(spark, "issues-current-state", source=tables_dir)
    merge_current_state(spark, read_table(spark, tables_dir, "issues"), root, "issues")
    return read_current_state(spark, root, "issues")


def merge_pull_request_fetches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every pull-request fetch into the current-state PR table of this input: one row per id."""
    prepare(spark)
    root = root or output_dir(spark, "pull-requests-current-state", source=tables_dir)
    merge_current_state(spark, read_table(spark, tables_dir, "pull_requests"), root, "pull_requests")
    return read_current_state(spark, root, "pull_requests")


def quarantine_invalid_lifecycles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split issue and PR rows whose times contradict each other into a quarantine table.

    Clean rows are written unchanged per source; the quarantine table holds
    one row per (source row, broken rule). Returns the quarantine table.
    """
    prepare(spark)
    root = out or output_dir(spark, "lifecycle-quarantine", source=tables_dir)
    issues = read_table(spark, tables_dir, "issues")
    prs = read_table(spark, tables_dir, "pull_requests")
    _write_partitioned(issues.where(~violates_any(False)), f"{root}/clean/issues", "repo")
    _write_partitioned(prs.where(~violates_any(True)), f"{root}/clean/pull_requests", "repo")
    quarantined = lifecycle_violations(issues, "issues", False).unionByName(
        lifecycle_violations(prs, "pull_requests", True))
    _write_partitioned(quarantined, f"{root}/quarantine", None)
    return spark.read.parquet(f"{root}/quarantine").select("source", "id", "updated_at", "rule")
