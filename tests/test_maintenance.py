import os
import tempfile

from pyspark.sql import functions as F

from repopulse.plans import extract, maintenance
from repopulse.schemas import ISSUES
from repopulse.sources.tables import load_activity, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedupe_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    first = _rows(maintenance.dedupe_commits(spark, sf001, out=os.path.join(out, "c")))
    again = _rows(maintenance.dedupe_commits(spark, sf001, out=os.path.join(out, "c")))
    assert first == again
    commits = read_table(spark, sf001, "commits")
    assert len(first) == commits.select("repo", "sha").distinct().count()


def test_merge_fetches_idempotent_and_newer_wins(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "issues")
    issues = read_table(spark, sf001, "issues")
    maintenance.merge_current_state(spark, issues, root, "issues")
    once = _rows(maintenance.read_current_state(spark, root, "issues"))
    maintenance.merge_current_state(spark, issues, root, "issues")
    assert _rows(maintenance.read_current_state(spark, root, "issues")) == once
    assert len(once) == issues.select("id").distinct().count()
    newest = issues.groupBy("id").agg(F.max("updated_at").alias("u"))
    current = maintenance.read_current_state(spark, root, "issues")
    assert current.join(newest, "id").where(F.col("u") != F.col("updated_at")).count() == 0
    one = current.limit(1).collect()[0].asDict()
    newer = dict(one, title="retitled", updated_at=one["updated_at"].replace(year=one["updated_at"].year + 1))
    older = dict(one, title="stale", updated_at=one["updated_at"].replace(year=one["updated_at"].year - 1))
    updates = spark.createDataFrame([tuple(x[f] for f in ISSUES.fieldNames()) for x in (newer, older)], ISSUES)
    maintenance.merge_current_state(spark, updates, root, "issues")
    after = maintenance.read_current_state(spark, root, "issues").where(F.col("id") == one["id"]).collect()
    assert len(after) == 1 and after[0]["title"] == "retitled"


def test_load_exports_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r["table"]: (r["rows_read"], r["rows_written"])
              for r in maintenance.load_activity_exports(spark, sf001, out=out).collect()}
    assert set(counts) == set(maintenance.ACTIVITY_EXPORTS)
    for name, (read, written) in counts.items():
        assert read == written == read_table(spark, sf001, name).count()
    assert os.path.isdir(os.path.join(out, "commits", ))
    assert any(p.startswith("repo=") for p in os.listdir(os.path.join(out, "commits")))


def test_text_exports_parse_times_or_give_null(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "issues.csv")
    with open(path, "w") as f:
        f.write("id,repo,number,type,title,user_id,state,comments,created_at,updated_at,closed_at\n")
        f.write("1,o/r,1,issue,t,5,open,0,2024-01-02T03:04:05Z,2024-01-03 00:00:00,\n")
        f.write("2,o/r,2,issue,t,5,closed,0,not a time,2024-01-03T00:00:00Z,2024-01-04T00:00:00Z\n")
    rows = {r["id"]: r for r in load_activity(spark, path, "issues", "csv").collect()}
    assert rows[1]["created_at"].isoformat().startswith("2024-01-02T03:04:05")
    assert rows[1]["closed_at"] is None
    assert rows[2]["created_at"] is None and rows[2]["closed_at"] is not None


def test_ingest_appends_without_dedup(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    snaps, errs = os.path.join(folder, "s"), os.path.join(folder, "e")
    batch = extract.ingest_release_downloads(spark, sf001, snapshots=snaps, errors=errs).count()
    extract.ingest_release_downloads(spark, sf001, snapshots=snaps, errors=errs)
    assert spark.read.parquet(snaps).count() == 2 * batch
    assert batch == extract.flatten_release_assets(spark, sf001).count()
    assert any(p.startswith("fetch_date=") for p in os.listdir(snaps))
    parsed = extract.parse_responses(spark, sf001)
    assert spark.read.parquet(errs).count() == 2 * parsed.where(F.col("error").isNotNull()).count()
