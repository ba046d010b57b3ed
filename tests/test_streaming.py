"""Streams drained in two runs from one checkpoint equal the batch result over the whole table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from repopulse.operators import lifecycle
from repopulse.plans import extract, maintenance, metrics, people, reports
from repopulse.sources.tables import read_table
from repopulse.streaming import jobs
from repopulse.streaming.current_table import CurrentTable
from repopulse.streaming.report import stream_report_by_repo

SPLITS = 4


def stale_issues(spark, tables_dir):
    """The alerts of the whole tables at once."""
    activity = jobs.issue_activity(read_table(spark, tables_dir, "issues"), read_table(spark, tables_dir, "issue_events"))
    known = activity.where("is_issue").select("id").distinct()
    return lifecycle.quiet_spells(activity.join(known, "id", "left_semi"), jobs.QUIET_DAYS, "2026-12-28")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_table(spark, src_dir, name, folder, parts):
    """Write the table as numbered files, in its row order, into ``folder/<name>.parquet/``."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = df.agg(F.min("_n"), F.max("_n")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    target = os.path.join(folder, f"{name}.parquet")
    for i in range(parts):
        lo = bounds[0] + i * step
        piece = df.where((F.col("_n") >= lo) & (F.col("_n") < lo + step)).drop("_n").coalesce(1)
        piece.write.mode("overwrite").parquet(os.path.join(folder, "staging", name, str(i)))
    return target


def _publish(folder, name, i):
    staging = os.path.join(folder, "staging", name, str(i))
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in sorted(os.listdir(staging)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(target, f"part-{i:03d}.parquet"))


CASES = [
    ("commits", jobs.stream_commit_activity_weekly, metrics.commit_activity_weekly),
    ("commits", jobs.stream_new_committers, metrics.first_seen_committers),
    ("issues", jobs.stream_issue_upsert, maintenance.merge_issue_fetches),
    ("pull_requests", jobs.stream_pull_request_upsert, maintenance.merge_pull_request_fetches),
    ("stars", jobs.stream_star_totals, metrics.star_running_total_weekly),
    ("issues", jobs.stream_stale_issues, stale_issues),
    ("commits", jobs.stream_commit_sessions, people.commit_sessions),
    ("assets", jobs.stream_download_peaks, metrics.downloads_total_weekly),
    ("release_responses", jobs.stream_release_downloads, extract.ingest_release_downloads),
]


@pytest.mark.parametrize("table,stream,batch", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_survives_a_restart(spark, sf001, table, stream, batch):
    folder = tempfile.mkdtemp(prefix="run-")
    _split_table(spark, sf001, table, folder, SPLITS)
    for other in ("users", "issue_events"):
        os.symlink(os.path.join(sf001, f"{other}.parquet"), os.path.join(folder, f"{other}.parquet"))
    ck, out = os.path.join(folder, "checkpoint"), os.path.join(folder, "out")
    for i in range(SPLITS // 2):
        _publish(folder, table, i)
    stream(spark, folder, files_per_batch=1, checkpoint=ck, table=out)
    for i in range(SPLITS // 2, SPLITS):
        _publish(folder, table, i)
    again = stream(spark, folder, files_per_batch=1, checkpoint=ck, table=out)
    assert _rows(again) == _rows(batch(spark, sf001))


def test_streams_of_empty_folders_give_empty_tables(spark, tmp_path):
    for table in ("commits", "issues", "issue_events", "release_responses"):
        (tmp_path / f"{table}.parquet").mkdir()
    for stream in (jobs.stream_commit_activity_weekly, jobs.stream_issue_upsert, jobs.stream_stale_issues, jobs.stream_commit_sessions):
        assert stream(spark, str(tmp_path)).count() == 0, stream.__name__


def test_the_current_table_holds_one_row_per_key(spark, tmp_path):
    table = CurrentTable(str(tmp_path), ["k"], "k bigint, v string", parts=4)
    table.write_batch(spark.createDataFrame([(i, "old") for i in range(20)], "k bigint, v string"), 0)
    for _ in range(2):  # the second batch is tried twice
        table.write_batch(spark.createDataFrame([(3, "new"), (50, "new")], "k bigint, v string"), 1)
    found = {r.k: r.v for r in table.current(spark).collect()}
    assert table.current(spark).count() == 21 and found == {**{i: "old" for i in range(20)}, 3: "new", 50: "new"}


def test_only_rejected_responses(spark, tmp_path):
    # Made-up bodies: text after the document, single quotes, and no document at all.
    bodies = ['{"data": {"repository": null}}] junk', "{'data': {}}", ""]
    folder = tmp_path / "release_responses.parquet"
    spark.createDataFrame([("o/r", b) for b in bodies], "repo string, body string").selectExpr(
        "repo", "timestamp'2024-01-01' AS requested_at", "200 AS status", "body").write.parquet(str(folder))
    assert jobs.stream_release_downloads(spark, str(tmp_path)).count() == 0
    assert {r.error for r in extract.parse_responses(spark, str(tmp_path)).collect()} == {"response body is not valid JSON"}


def test_report_stream_equals_batch_report(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    assert _rows(stream_report_by_repo(spark, path)) == _rows(reports.report_by_repo(spark, path))
