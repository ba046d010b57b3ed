"""Report jobs over a folder of activity tables: the reports, their summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.plans import report as R
from repopulse.plans.window import DEFAULT_WINDOW, DENSE_COMMIT_CUTOFF, ReportWindow
from repopulse.session import output_dir, prepare, shared_dir
from repopulse.sources.reports import read_report, write_report
from repopulse.sources.tables import read_tables


def _report(spark, tables_dir, grain, window: ReportWindow, **kw) -> DataFrame:
    prepare(spark)
    return R.activity_report(read_tables(spark, tables_dir), grain, window.start, window.as_of,
                             commit_cutoff=window.cutoff, **kw)


def activity_report_weekly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The weekly report of the whole project; weeks without new stars are dropped."""
    return _report(spark, tables_dir, "weekly", window)


def activity_report_monthly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The monthly report of the whole project; months without new stars are dropped."""
    return _report(spark, tables_dir, "monthly", window)


def activity_report_dense(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Weekly report for a long-lived project: earlier commit cutoff, spine to yesterday, every week kept."""
    prepare(spark)
    return R.activity_report(read_tables(spark, tables_dir), "weekly", window.start, window.as_of,
                             commit_cutoff=DENSE_COMMIT_CUTOFF, drop_starless=False, spine_as_of=window.yesterday)


def report_all_grains(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Weekly and monthly reports in one result, keyed by grain."""
    prepare(spark)
    return R.report_all_grains(read_tables(spark, tables_dir), window.start, window.as_of)


def report_by_repo(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The weekly report of every repository in one job."""
    return _report(spark, tables_dir, "weekly", window, keys=["repo"])


def report_summary(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Six headline figures from the project's weekly report."""
    return R.report_summary(activity_report_weekly(spark, tables_dir, window))


def summary_by_repo(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Six headline figures for every repository."""
    return R.report_summary(report_by_repo(spark, tables_dir, window), keys=["repo"])


def latest_weekly_report_row(spark: SparkSession, tables_dir: str,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each repository's most recent weekly report row."""
    return R.latest_row(report_by_repo(spark, tables_dir, window), keys=["repo"])


def pack_series(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Both report grains as parallel arrays, with display labels for months."""
    return R.pack_series(report_all_grains(spark, tables_dir, window))


def chart_series(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The dashboard's nine plotted series as a long table."""
    return R.chart_series(report_all_grains(spark, tables_dir, window))


def report_document(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                    updated_at: str | None = None) -> DataFrame:
    """The report document: summary, the series of both grains and the update time."""
    prepare(spark)
    shared_dir(spark)
    rows = report_all_grains(spark, tables_dir, window).checkpoint()  # a row per period, read twice
    packed, summary = R.pack_series(rows), R.report_summary(rows.where("grain = 'weekly'"))
    stamp = F.lit(updated_at) if updated_at else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return R.report_document(packed, summary, stamp)


def publish_report_document(spark: SparkSession, tables_dir: str, path: str | None = None,
                            window: ReportWindow = DEFAULT_WINDOW) -> str:
    """Write the report document (JSON) to ``path`` or a new folder below the shared folder."""
    target = path or output_dir(spark, "report-document", fresh=True)
    write_report(report_document(spark, tables_dir, window).coalesce(1), target)
    return target


def read_report_series(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Publish the report document, then read it back as one row per grain and position."""
    return read_report(spark, publish_report_document(spark, tables_dir, window=window))
