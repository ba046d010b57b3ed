"""The per-repository weekly report, refreshed incrementally from activity streams.

The five activity tables arrive as one stream of envelopes (table name,
repository, row as JSON). Each micro-batch lands its rows in per-table
folders (named by batch id and partitioned by repository, so a retried batch
replaces itself), then recomputes the report only for the repositories that
batch touched, reading their landed history through partition pruning. The
current report takes, for each repository, the rows of its latest refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from repopulse.plans.report import activity_report
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.schemas import TABLES
from repopulse.session import output_dir, prepare
from repopulse.sources.tables import read_table
from repopulse.streaming.current_table import run_until_drained, stream_table

STREAMED = ("commits", "issues", "pull_requests", "stars", "assets")


def _envelopes(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    out = None
    for name in STREAMED:
        s = stream_table(spark, tables_dir, name, files_per_batch)
        env = s.select(F.lit(name).alias("table"), "repo", F.to_json(F.struct(*s.columns)).alias("row"))
        out = env if out is None else out.unionByName(env)
    return out


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = TABLES[name]
    try:
        df = spark.read.schema(schema).parquet(f"{root}/landed/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def refresh_report(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, users: DataFrame,
                   window: ReportWindow) -> None:
    batch = batch.persist()
    for name in STREAMED:
        rows = batch.where(F.col("table") == name).select(F.from_json("row", TABLES[name]).alias("r")).select("r.*")
        rows.write.mode("overwrite").partitionBy("repo").parquet(f"{root}/landed/{name}/batch={batch_id}")
    changed = batch.select("repo").distinct()
    changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{root}/refreshed/batch={batch_id}")
    tables = {name: _landed(spark, root, name).join(changed, "repo", "left_semi") for name in STREAMED}
    tables["users"] = users
    report = activity_report(tables, "weekly", window.start, window.as_of, commit_cutoff=window.cutoff, keys=["repo"])
    report.write.mode("overwrite").parquet(f"{root}/report/batch={batch_id}")
    batch.unpersist()


def current_report(spark: SparkSession, root: str) -> DataFrame:
    latest = spark.read.parquet(f"{root}/refreshed").groupBy("repo").agg(F.max("batch").alias("batch"))
    rows = spark.read.parquet(f"{root}/report")
    cols = [c for c in rows.columns if c != "batch"]
    return rows.join(latest, ["repo", "batch"], "inner").select(*cols)


def stream_report_by_repo(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                          root: str | None = None, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Weekly report per repository, recomputed per micro-batch only for repositories with new rows."""
    prepare(spark)
    root = root or output_dir(spark, "stream-report-by-repo", fresh=True)
    users = read_table(spark, tables_dir, "users")

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_report(spark, batch, batch_id, root, users, window)

    run_until_drained(_envelopes(spark, tables_dir, files_per_batch), f"{root}/checkpoint", handle, mode="append")
    return current_report(spark, root)
