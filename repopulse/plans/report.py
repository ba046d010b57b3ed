"""The activity report: seventeen metrics per period, and what is built from it.

``activity_report`` computes each metric series with the operators, each
aggregated to one row per (key, period), and combines them with one union and
one grouping instead of a chain of joins: every series is small after its own
aggregation, and the combination costs a single shuffle whatever the number
of series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.periods import display_label
from repopulse.operators.actors import actor_activity, commits_since, distinct_commits
from repopulse.operators.counters import (
    counter_peaks,
    downloads_total,
    exclude_assets,
    running_total,
    stars_new,
    user_stars,
)
from repopulse.operators.lifecycle import current_issues, current_pull_requests, lifecycle_activity
from repopulse.operators.spine import keyed_spine
from repopulse.schemas import METRIC_NAMES, REPORT_METRICS, SUMMARY_FIELDS

# Which of the dashboard's charts plots which report column.
CHART_SERIES = [
    ("issues", "issues_new"),
    ("issues", "issues_closed"),
    ("pr", "pr_new"),
    ("pr", "pr_merged"),
    ("pr-time_to_merge", "pr_time_to_merge_mean_hours"),
    ("committers", "committers"),
    ("committers", "committers_recurrent"),
    ("committers", "committers_new"),
    ("commits", "commits"),
]

_TYPES = dict(REPORT_METRICS)


def _series(df: DataFrame, keys: Sequence[str], renames: Mapping[str, str]) -> DataFrame:
    return df.select(*keys, "period", *[F.col(src).cast(_TYPES[dst]).alias(dst) for src, dst in renames.items()])


def metric_series(tables: Mapping[str, DataFrame], grain: str, start, as_of, commit_cutoff=None,
                  keys: Sequence[str] = ()) -> list[DataFrame]:
    """Each metric family as its own (keys, period, metrics...) DataFrame."""
    keys = list(keys)
    cutoff = commit_cutoff if commit_cutoff is not None else start
    commits = commits_since(tables["commits"], cutoff, keys)
    issues = current_issues(tables["issues"], keys)
    prs = current_pull_requests(tables["pull_requests"], keys)
    stars = user_stars(tables["stars"].select(*keys, "user_id", "starred_at"), tables["users"])
    assets = exclude_assets(tables["assets"].select(*keys, "asset_name", "download_count", "fetched_at"))
    return [
        _series(distinct_commits(commits, grain, keys), keys, {"commits": "commits"}),
        _series(actor_activity(commits, grain, start, as_of, keys), keys,
                {"active": "committers", "new": "committers_new", "recurrent": "committers_recurrent"}),
        _series(lifecycle_activity(issues, grain, start, as_of, keys), keys,
                {"new": "issues_new", "closed": "issues_closed",
                 "open_total": "issues_open_total", "closed_total": "issues_closed_total"}),
        _series(lifecycle_activity(prs, grain, start, as_of, keys,
                                   counts_as_new=F.col("draft") == F.lit(False), merged="merged_at"), keys,
                {"new": "pr_new", "closed": "pr_closed", "merged": "pr_merged",
                 "mean_hours": "pr_time_to_merge_mean_hours",
                 "open_total": "pr_open_total", "closed_total": "pr_closed_total"}),
        _series(running_total(stars_new(stars, grain, start, as_of, keys), "stars_new", "stars_total", keys),
                keys, {"stars_new": "stars_new", "stars_total": "stars_total"}),
        _series(downloads_total(counter_peaks(assets, grain, keys), keys), keys, {"total": "downloads_total"}),
    ]


def _all_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    names = ["commits", "issues", "pull_requests", "stars", "assets"]
    frames = [tables[n].select(*keys) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def activity_report(tables: Mapping[str, DataFrame], grain: str, start, as_of, commit_cutoff=None,
                    drop_starless: bool = True, keys: Sequence[str] = (), spine_as_of=None) -> DataFrame:
    """The report: one row per (keys, spine period), seventeen metrics, missing values 0.

    ``start`` opens the spine and is the default commit cutoff; ``as_of``
    closes the spine (``spine_as_of`` overrides it, e.g. to stop at
    yesterday). With ``drop_starless`` (the default) a period without a
    qualifying new star loses its row, after recurrence, backlogs and running
    star totals have been computed over the whole spine. Otherwise every spine
    period is kept, with star columns 0 where there are no stars.
    """
    keys = list(keys)
    last = spine_as_of if spine_as_of is not None else as_of
    series = metric_series(tables, grain, start, last, commit_cutoff, keys)
    kept = "stars_new"  # set only where there are stars
    if not drop_starless:
        key_rows = _all_keys(tables, keys) if keys else tables["commits"].sparkSession.range(1)
        series.append(keyed_spine(key_rows, keys, start, last, grain).select(*keys, "period", F.lit(1).alias("_spine")))
        kept = "_spine"
    combined = series[0]
    for s in series[1:]:
        combined = combined.unionByName(s, allowMissingColumns=True)
    report = (
        combined.groupBy(*keys, "period").agg(*[F.max(m).alias(m) for m in dict.fromkeys([*METRIC_NAMES, kept])])
        .where(F.col(kept).isNotNull())
        .select(*keys, "period", *[F.coalesce(F.col(m), F.lit(0).cast(_TYPES[m])).alias(m) for m in METRIC_NAMES])
    )
    return report


def report_all_grains(tables: Mapping[str, DataFrame], start, as_of, keys: Sequence[str] = (),
                      grains: Sequence[str] = ("weekly", "monthly")) -> DataFrame:
    """The report of each grain, keyed by a ``grain`` column."""
    out = None
    for g in grains:
        r = activity_report(tables, g, start, as_of, keys=keys)
        r = r.select(F.lit(g).alias("grain"), *r.columns)
        out = r if out is None else out.unionByName(r)
    return out


def report_summary(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Headline figures from a weekly report: the last row's levels and the sum of new committers.

    No row when the report is empty.
    """
    keys = list(keys)
    last = F.max_by(
        F.struct(
            F.col("stars_total").alias("stars"),
            F.col("downloads_total").alias("downloads"),
            F.col("pr_open_total").alias("pr_open"),
            F.col("issues_open_total").alias("issues_open"),
            F.col("committers_recurrent").alias("committers_recurrent"),
        ),
        "period",
    ).alias("_last")
    agg = report.groupBy(*keys).agg(last, F.sum("committers_new").cast("long").alias("committers"))
    return agg.where(F.col("_last").isNotNull()).select(
        *keys, *[F.col("committers") if f == "committers" else F.col(f"_last.{f}").alias(f) for f in SUMMARY_FIELDS]
    )


def latest_row(report: DataFrame, keys: Sequence[str] = ("repo",)) -> DataFrame:
    """Each key's report row with the largest period label."""
    keys = list(keys)
    cols = [c for c in report.columns if c not in keys]
    return (
        report.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), "period").alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def _field(name: str):
    return lambda r: r[name]


def pack_series(report: DataFrame, keys: Sequence[str] = ("grain",)) -> DataFrame:
    """Parallel arrays per grain, one per column, ordered by raw period label.

    Rows are collected as structs and sorted, so position i of every array
    comes from one report row; ``date`` holds display labels. A group is one
    grain's series, whose length is bounded by the spine (one entry per day
    at most).
    """
    keys = list(keys)
    rows = F.array_sort(F.collect_list(F.struct("period", *METRIC_NAMES)))
    packed = report.groupBy(*keys).agg(rows.alias("_rows"))
    return packed.select(
        *keys,
        F.transform("_rows", lambda r: display_label(r["period"])).alias("date"),
        *[F.transform("_rows", _field(m)).alias(m) for m in METRIC_NAMES],
    )


def chart_series(report: DataFrame, keys: Sequence[str] = ("grain",)) -> DataFrame:
    """The nine plotted series as a long table: one row per (keys, period, series)."""
    keys = list(keys)
    entries = F.array(*[
        F.struct(F.lit(chart).alias("chart"), F.lit(name).alias("series"), F.col(name).cast("double").alias("value"))
        for chart, name in CHART_SERIES
    ])
    return report.select(*keys, "period", F.inline(entries)).select(*keys, "chart", "series", "period", "value")


def report_document(packed: DataFrame, summary: DataFrame, updated_at: Column | str) -> DataFrame:
    """One row ``{summary, timeseries: {grain: arrays}, updated_at}``.

    ``packed`` has one row per grain and ``summary`` at most one row; they are
    combined by one aggregation rather than a join.
    """
    series_cols = ["date", *METRIC_NAMES]
    entries = packed.select(F.struct(F.col("grain").alias("key"), F.struct(*series_cols).alias("value")).alias("_e"))
    heads = summary.select(F.struct(*SUMMARY_FIELDS).alias("_s"))
    stamp = F.lit(updated_at) if isinstance(updated_at, str) else updated_at
    return (
        entries.unionByName(heads, allowMissingColumns=True)
        .agg(F.first("_s", ignorenulls=True).alias("summary"),
             F.map_from_entries(F.array_sort(F.collect_list("_e"))).alias("timeseries"))
        .select("summary", "timeseries", stamp.alias("updated_at"))
    )
