"""Items with a start and an optional end: issues and pull requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.periods import hours_between, period_label, spine_literal
from repopulse.operators.state import current_state


def only_issues(issues: DataFrame) -> DataFrame:
    """Rows whose ``type`` is exactly ``issue`` (not the issue side of a PR)."""
    return issues.where(F.col("type") == F.lit("issue"))


def non_draft(prs: DataFrame) -> DataFrame:
    """Pull requests known not to be drafts; a NULL flag is dropped too."""
    return prs.where(F.col("draft").eqNullSafe(F.lit(False)))


def current_issues(issues: DataFrame, keys: Sequence[str] = ("repo",),
                   columns: Sequence[str] = ("type", "created_at", "closed_at")) -> DataFrame:
    """Current state of each issue id (latest ``updated_at``), real issues only."""
    cols = list(dict.fromkeys([*keys, *columns, "type"]))
    state = current_state(issues.select("id", "updated_at", *cols), columns=["id", *cols, "updated_at"])
    return only_issues(state)


def current_pull_requests(prs: DataFrame, keys: Sequence[str] = ("repo",),
                          columns: Sequence[str] = ("draft", "created_at", "closed_at", "merged_at")) -> DataFrame:
    """Current state of each pull request id (latest ``updated_at``)."""
    cols = list(dict.fromkeys([*keys, *columns]))
    return current_state(prs.select("id", "updated_at", *cols), columns=["id", *cols, "updated_at"])


def count_by_period(df: DataFrame, ts: str, grain: str, keys: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """Distinct ids per period of ``ts``; rows with a NULL ``ts`` are skipped."""
    keys = list(keys)
    return (
        df.where(F.col(ts).isNotNull())
        .select(*keys, period_label(ts, grain).alias("period"), id_col)
        .groupBy(*keys, "period")
        .agg(F.count_distinct(id_col).alias("n"))
    )


def time_to_resolve(df: DataFrame, start: str, end: str, grain: str, keys: Sequence[str] = (),
                    count_name: str = "merged") -> DataFrame:
    """For resolved items, by period of **creation**: distinct ids and mean hours to resolution.

    The mean is over rows of seconds divided by 3600; after ``current_state``
    there is one row per id.
    """
    keys = list(keys)
    return (
        df.where(F.col(end).isNotNull())
        .select(*keys, period_label(start, grain).alias("period"), "id",
                (F.unix_timestamp(end) - F.unix_timestamp(start)).alias("_secs"))
        .groupBy(*keys, "period")
        .agg(F.count_distinct("id").alias(count_name), (F.avg("_secs") / F.lit(3600.0)).alias("mean_hours"))
    )


def merged_pull_requests(current: DataFrame) -> DataFrame:
    """Merged pull requests with their hours from creation to merge (may be negative)."""
    return current.where(F.col("merged_at").isNotNull()).select(
        "id", "repo", "created_at", "merged_at", hours_between("created_at", "merged_at").alias("hours_to_merge")
    )


def backlog(items: DataFrame, start: str, end: str, grain: str, spine_start, spine_as_of,
            keys: Sequence[str] = ()) -> DataFrame:
    """Open and closed items at the end of every spine period, per key present in ``items``.

    With ``c`` the period of ``start`` and ``x`` that of ``end``: an item is
    open at ``p`` when ``c <= p`` and (``x`` is NULL or ``p < x``), and closed
    when ``x <= p``. Instead of testing every item against every period (a
    cross join), each item emits at most two deltas: open +1 at ``c`` (if it
    is ever open), open -1 and closed +1 at ``x``. Deltas are summed per
    (key, period) with partial aggregation, and running sums over each key's
    periods in label order give the totals; items older than the spine are
    part of the running sum (the opening backlog).
    """
    keys = list(keys)
    renamed = items.withColumnRenamed(start, "created_at") if start != "created_at" else items
    renamed = renamed.withColumnRenamed(end, "closed_at") if end != "closed_at" else renamed
    return lifecycle_activity(renamed, grain, spine_start, spine_as_of, keys).select(
        *keys, "period", "open_total", "closed_total")


def lifecycle_violations(df: DataFrame, source: str, with_merge: bool) -> DataFrame:
    """One row per (row, broken rule): times that contradict each other.

    ``closed_before_created``: closed_at < created_at. ``merged_not_closed``
    (pull requests): merged_at set while closed_at is NULL. NULL times break
    no rule.
    """
    rules = [F.when(F.col("closed_at") < F.col("created_at"), F.lit("closed_before_created"))]
    if with_merge:
        rules.append(F.when(F.col("merged_at").isNotNull() & F.col("closed_at").isNull(),
                            F.lit("merged_not_closed")))
    return (
        df.select(F.lit(source).alias("source"), "id", "updated_at",
                  F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("rule"))
    )


def violates_any(with_merge: bool):
    cond = F.coalesce(F.col("closed_at") < F.col("created_at"), F.lit(False))
    if with_merge:
        cond = cond | (F.col("merged_at").isNotNull() & F.col("closed_at").isNull())
    return cond


def lifecycle_activity(items: DataFrame, grain: str, spine_start, spine_as_of, keys: Sequence[str] = (),
                       counts_as_new=None, merged: str | None = None) -> DataFrame:
    """All per-period metrics of a lifecycle table from one aggregation, at every spine period.

    Each current-state item emits one row at its creation period and one at
    its closing period, carrying: ``new`` (items created; ``counts_as_new``
    narrows which), ``closed``, the backlog deltas, and with ``merged`` the
    merged count and seconds to merge (by creation period). One grouping per
    (key, period) then yields every metric, and running sums of the deltas
    give the backlog. Output per (key, spine period): new, closed, merged,
    mean_hours, open_total, closed_total; counts are NULL where no item
    contributes, totals are always set.
    """
    keys = list(keys)
    c = period_label("created_at", grain)
    x = period_label("closed_at", grain)
    ever_open = c.isNotNull() & (x.isNull() | (c < x))
    is_new = F.lit(True) if counts_as_new is None else F.coalesce(counts_as_new, F.lit(False))
    has_merge = F.col(merged).isNotNull() if merged else F.lit(False)
    secs = (F.unix_timestamp(merged) - F.unix_timestamp("created_at")) if merged else F.lit(None).cast("long")
    zero = F.lit(0)
    rows = items.select(*keys, F.inline(F.array(
        F.struct(c.alias("period"), F.when(is_new, 1).otherwise(0).alias("new"), zero.alias("closed"),
                 F.when(has_merge, 1).otherwise(0).alias("merged"), F.when(has_merge, secs).alias("secs"),
                 F.when(ever_open, 1).otherwise(0).alias("d_open"), zero.alias("d_closed")),
        F.struct(x.alias("period"), zero.alias("new"), F.when(x.isNotNull(), 1).otherwise(0).alias("closed"),
                 zero.alias("merged"), F.lit(None).cast("long").alias("secs"),
                 F.when(ever_open & x.isNotNull(), -1).otherwise(0).alias("d_open"),
                 F.when(x.isNotNull(), 1).otherwise(0).alias("d_closed")),
    ))).where(F.col("period").isNotNull())
    per_period = rows.groupBy(*keys, "period").agg(
        F.sum("new").alias("new"), F.sum("closed").alias("closed"), F.sum("merged").alias("merged"),
        F.sum("secs").alias("secs"), F.sum("d_open").alias("d_open"), F.sum("d_closed").alias("d_closed"),
    )
    # Each key's period rows, in label order, carry running totals; a row stands for every spine
    # period from its own label up to the next row's, and the first row also for the spine
    # periods before it (totals 0). No grid of keys x periods is joined or rescanned.
    spine = spine_literal(spine_start, spine_as_of, grain)
    w = Window.partitionBy(*keys).orderBy("period")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        per_period.withColumn("open_total", F.sum("d_open").over(running).cast("long"))
        .withColumn("closed_total", F.sum("d_closed").over(running).cast("long"))
        .withColumn("_next", F.lead("period").over(w))
        .withColumn("_prev", F.lag("period").over(w))
    )
    before = F.when(F.col("_prev").isNull(), F.filter(spine, lambda s: s < F.col("period"))).otherwise(
        F.array().cast("array<string>"))
    after = F.filter(spine, lambda s: (s >= F.col("period")) & (F.col("_next").isNull() | (s < F.col("_next"))))
    entries = F.concat(
        F.transform(before, lambda s: F.struct(s.alias("_label"), F.lit(True).alias("_zero"))),
        F.transform(after, lambda s: F.struct(s.alias("_label"), F.lit(False).alias("_zero"))),
    )
    out = runs.select(*keys, F.col("period").alias("_own"), "new", "closed", "merged", "secs", "open_total",
                      "closed_total", F.inline(entries))
    own = F.col("_label") == F.col("_own")
    return out.select(
        *keys, F.col("_label").alias("period"),
        F.when(own & (F.col("new") > 0), F.col("new")).alias("new"),
        F.when(own & (F.col("closed") > 0), F.col("closed")).alias("closed"),
        F.when(own & (F.col("merged") > 0), F.col("merged")).alias("merged"),
        F.when(own & (F.col("merged") > 0), F.col("secs") / F.col("merged") / F.lit(3600.0)).alias("mean_hours"),
        F.when(F.col("_zero"), F.lit(0).cast("long")).otherwise(F.col("open_total")).alias("open_total"),
        F.when(F.col("_zero"), F.lit(0).cast("long")).otherwise(F.col("closed_total")).alias("closed_total"),
    )


def quiet_spells(activity: DataFrame, days: int, as_of) -> DataFrame:
    """Times since which an open item had no activity for ``days`` days, one row per spell: ``id``, ``quiet_since``, ``alert_at``.

    ``activity`` has ``id``, ``at`` and ``effect`` (0 none, 1 reopens, 2 closes; a closing counts last among
    equal times). Repeated rows change nothing. A spell that has not lasted ``days`` days by ``as_of`` is left out.
    """
    times = activity.groupBy("id", "at").agg(F.max("effect").alias("effect"))
    w = Window.partitionBy("id").orderBy("at")
    state = F.last(F.when(F.col("effect") > 0, F.col("effect")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    alert_at = F.col("at") + F.make_dt_interval(F.lit(days))
    found = times.select("id", F.col("at").alias("quiet_since"), alert_at.alias("alert_at"), F.lead("at").over(w).alias("next"), state.alias("state"))
    quiet = (F.col("next").isNull() | (F.col("next") >= F.col("alert_at"))) & (F.col("alert_at") <= F.lit(as_of).cast("timestamp"))
    return found.where(quiet & ~F.col("state").eqNullSafe(2)).select("id", "quiet_since", "alert_at")
