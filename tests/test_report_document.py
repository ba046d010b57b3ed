import pytest
from pyspark.sql import functions as F

from repopulse.plans import report as R
from repopulse.schemas import METRIC_NAMES, REPORT_METRICS
from repopulse.sources.reports import read_report, read_summary, write_report


@pytest.fixture
def made_up(spark):
    """A made-up report: metric number k of period number i is 100 * i + k."""
    periods = [("monthly", "2023-08"), ("monthly", "2023-09"), ("weekly", "2023-W31")]
    rows = spark.createDataFrame([(g, p, i) for i, (g, p) in enumerate(periods)], "grain string, period string, i int").repartition(3)
    return rows.select("grain", "period", *[(100 * F.col("i") + k).cast(t).alias(m) for k, (m, t) in enumerate(REPORT_METRICS)])


def test_arrays_are_parallel_and_in_period_order(made_up):
    packed = {r.grain: r for r in R.pack_series(made_up).collect()}
    assert packed["monthly"].date == ["2023-Aug", "2023-Sep"] and packed["weekly"].date == ["2023-W31"]
    assert all(packed["monthly"][m] == [k, 100 + k] for k, m in enumerate(METRIC_NAMES))


def test_charts_hold_nine_series_for_each_period(made_up):
    rows = R.chart_series(made_up).collect()
    assert len(rows) == 27
    merged = {(r.grain, r.period): r.value for r in rows if r.series == "pr_merged"}
    assert merged == {("monthly", "2023-08"): 10.0, ("monthly", "2023-09"): 110.0, ("weekly", "2023-W31"): 210.0}


def test_a_written_document_reads_back_whole(spark, made_up, tmp_path):
    summary = R.report_summary(made_up.where("grain = 'weekly'"))
    write_report(R.report_document(R.pack_series(made_up), summary, "2023-10-01T00:00:00Z"), f"{tmp_path}/doc")
    rows = {(r.grain, r.position): r for r in read_report(spark, f"{tmp_path}/doc").collect()}
    assert {k: r.date for k, r in rows.items()} == {("monthly", 0): "2023-Aug", ("monthly", 1): "2023-Sep", ("weekly", 0): "2023-W31"}
    assert rows["monthly", 1].commits == 100 and rows["weekly", 0].downloads_total == 216
    head = read_summary(spark, f"{tmp_path}/doc").collect()
    assert [(r.stars, r.downloads, r.committers, r.updated_at) for r in head] == [(215, 216, 202, "2023-10-01T00:00:00Z")]


def test_arrays_of_different_lengths_fail(spark, made_up, tmp_path):
    packed = R.pack_series(made_up).withColumn("commits", F.slice("commits", 1, 1))
    write_report(R.report_document(packed, R.report_summary(made_up), "2023-10-01T00:00:00Z"), f"{tmp_path}/doc")
    with pytest.raises(Exception, match="differ in length for grain monthly"):
        read_report(spark, f"{tmp_path}/doc").collect()
