"""Project health: dependence on few authors, shared contributors, labels, reopened items and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.periods import month_label, spine_literal, week_label
from repopulse.operators import actors, counters, lifecycle
from repopulse.operators.spine import keyed_spine
from repopulse.operators.state import current_state
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table


def _authored(spark: SparkSession, tables_dir: str, window: ReportWindow) -> DataFrame:
    commits = actors.commits_since(read_table(spark, tables_dir, "commits"), window.cutoff)
    return commits.where(F.col("author_id").isNotNull())


def bus_factor_by_repo(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The smallest number of authors who together wrote at least half of each repository's commits.

    Authors with equally many commits are one row before the running sum, so that a repository
    with millions of authors still has a short window.
    """
    prepare(spark)
    per_author = _authored(spark, tables_dir, window).groupBy("repo", "author_id").agg(F.count_distinct("sha").alias("n"))
    levels = per_author.groupBy("repo", "n").agg(F.count("*").alias("authors"))
    above = Window.partitionBy("repo").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("repo")
    own = F.col("n") * F.col("authors")
    sums = levels.select("repo", "n", F.sum(own).over(whole).alias("commits"), F.sum("authors").over(whole).alias("all_authors"),
                         (F.sum(own).over(above) - own).alias("before"), (F.sum("authors").over(above) - F.col("authors")).alias("authors_before"), "authors")
    middle = sums.where("2 * before < commits and 2 * (before + n * authors) >= commits")
    return middle.select("repo", "commits", F.col("all_authors").alias("authors"),
                         F.expr("authors_before + (commits - 2 * before + 2 * n - 1) div (2 * n)").alias("bus_factor"))


def contributor_overlap_by_repo(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """How many authors committed to both of two repositories in a month.

    Authors with the same set of repositories in a month are counted first, so pairs are formed
    once per different set and not once per author.
    """
    prepare(spark)
    months = _authored(spark, tables_dir, window).groupBy(month_label("author_date").alias("period"), "author_id").agg(
        F.array_sort(F.collect_set("repo")).alias("repos"))
    sets = months.where(F.size("repos") > 1).groupBy("period", "repos").agg(F.count("*").alias("authors"))
    first = sets.select("period", "authors", "repos", F.posexplode("repos").alias("at", "repo_a")).repartition("period", "repos", "at")  # a long set's pairs are many tasks' work
    pairs = first.select("period", "authors", "repo_a", F.explode(F.slice("repos", F.col("at") + 2, F.size("repos"))).alias("repo_b"))
    return pairs.groupBy("period", "repo_a", "repo_b").agg(F.sum("authors").alias("shared"))


def issue_backlog_by_label(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Open and closed issues carrying each label at the end of every spine week.

    The last event of a week tells whether an issue carries the label from then on. Each span of
    carrying is cut at the issue's closing, and its ends are summed as +1 and -1.
    """
    prepare(spark)
    issues = lifecycle.current_issues(read_table(spark, tables_dir, "issues")).select(
        F.col("id").alias("issue_id"), "repo", week_label("created_at").alias("created"), week_label("closed_at").alias("closed"))
    events = read_table(spark, tables_dir, "issue_events").where(F.col("event").isin("labeled", "unlabeled") & F.col("label").isNotNull())
    weeks = events.groupBy("issue_id", "label", week_label("created_at").alias("since")).agg(
        F.max_by(F.col("event") == "labeled", F.struct("created_at", "id")).alias("carried"))
    spans = weeks.withColumn("until", F.lead("since").over(Window.partitionBy("issue_id", "label").orderBy("since"))).where("carried")
    spine = spine_literal(window.start, window.as_of, "weekly")
    spans = spans.where((F.col("since") <= F.array_max(spine)) & (F.col("until").isNull() | (F.col("until") > F.array_min(spine)))).join(issues, "issue_id")

    def ends(column: str, begin, end):
        """Two changes of ``column``: up where the span begins and down where it ends, if it has any length."""
        some = begin.isNotNull() & (end.isNull() | (begin < end))
        return [F.struct(F.when(some, at).alias("period"), *[F.lit(change if name == column else 0).alias(name) for name in ("open", "closed")])
                for at, change in ((begin, 1), (end, -1))]

    since, until, created, closed = (F.col(c) for c in ("since", "until", "created", "closed"))
    changes = spans.select("repo", "label", F.inline(F.array(
        *ends("open", F.greatest(since, created), F.least(until, closed)),
        *ends("closed", F.when(closed.isNotNull(), F.greatest(since, closed)), until)))).where("period is not null")
    grid = keyed_spine(spans.select("repo", "label").distinct(), ["repo", "label"], window.start, window.as_of, "weekly")
    both = changes.unionByName(grid.select("repo", "label", "period", F.lit(True).alias("shown")), allowMissingColumns=True)
    sums = both.groupBy("repo", "label", "period").agg(F.sum("open").alias("open"), F.sum("closed").alias("closed"), F.max("shown").alias("shown"))
    w = Window.partitionBy("repo", "label").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select("repo", "period", "label", F.coalesce(F.sum("open").over(w), F.lit(0)).alias("open_total"),
                       F.coalesce(F.sum("closed").over(w), F.lit(0)).alias("closed_total"), "shown").where("shown").drop("shown")


def reopen_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closings per repository and month, how many were undone later, and after how many hours."""
    prepare(spark)
    tables = [("issues", "issue_events", "issue_id"), ("pull_requests", "pull_request_events", "pull_request_id")]
    issues, prs = (
        read_table(spark, tables_dir, table).where(F.col("event").isin("closed", "reopened"))
        .select(F.lit(source).alias("source"), "id", "repo", F.col(item).alias("item"), "event", "created_at").dropDuplicates(["id"])
        for source, table, item in tables)
    w = Window.partitionBy("source", "item").orderBy("created_at", "id")
    events = issues.unionByName(prs).withColumn("next", F.lead(F.struct("event", "created_at")).over(w)).where("event = 'closed'")
    undone = F.col("next.event") == "reopened"
    seconds = F.unix_timestamp("next.created_at") - F.unix_timestamp("created_at")
    return events.groupBy("source", "repo", month_label("created_at").alias("period")).agg(
        F.count("*").alias("closings"), F.count_if(undone).alias("reopened"), (F.avg(F.when(undone, seconds)) / 3600).alias("mean_hours"))


def release_adoption_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release's download level by full weeks since it was published, or first read where that is unknown."""
    prepare(spark)
    key = ["repo", "release_name"]
    assets = counters.exclude_assets(read_table(spark, tables_dir, "assets")).select(*key, "asset_name", "download_count", "fetched_at")
    published = read_table(spark, tables_dir, "releases").select("repo", F.col("name").alias("release_name"), "published_at")
    starts = assets.select(*key, "fetched_at").unionByName(published, allowMissingColumns=True).groupBy(*key).agg(
        F.coalesce(F.min("published_at"), F.min("fetched_at")).alias("started_at"))
    week = F.floor((F.unix_timestamp("fetched_at") - F.unix_timestamp("started_at")) / (7 * 86400)).cast("int")
    peaks = assets.join(starts, key).where("fetched_at >= started_at").groupBy(*key, week.alias("week"), "started_at", "asset_name").agg(
        F.max("download_count").alias("peak"))
    return peaks.groupBy(*key, "week", "started_at").agg(F.sum("peak").alias("downloads"))


def _covering_releases(releases: DataFrame, days: DataFrame) -> DataFrame:
    """For every (repo, day), the releases in order that can cover a time of that day: the day's own and the next one."""
    own = releases.groupBy("repo", F.to_date("published_at").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("published_at", "release_id"))).alias("own"))
    grid = days.distinct().unionByName(own, allowMissingColumns=True).groupBy("repo", "day").agg(F.first("own", ignorenulls=True).alias("own"))
    later = Window.partitionBy("repo").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.try_element_at("own", F.lit(1)), ignorenulls=True).over(later)
    return grid.select("repo", "day", F.array_compact(F.concat(F.coalesce("own", F.array()), F.array(following))).alias("releases"))


def release_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits, committers, merged pull requests and closed issues between each release and the one before.

    Activity meets its release by an equal (repository, day), so a busy repository is spread over
    its days; only its calendar of days is one window.
    """
    prepare(spark)
    releases = current_state(read_table(spark, tables_dir, "releases"), version_col="fetched_at").where("published_at is not null").select(
        F.col("id").alias("release_id"), "repo", "name", "published_at")
    commits = read_table(spark, tables_dir, "commits").select("repo", F.col("author_date").alias("at"), "sha", F.col("raw_author").alias("author"))
    first = commits.where("author is not null").groupBy("repo", "author").agg(F.min("at").alias("at"))
    merged = lifecycle.current_pull_requests(read_table(spark, tables_dir, "pull_requests"), columns=["merged_at"])
    closed = lifecycle.current_issues(read_table(spark, tables_dir, "issues"), columns=["closed_at"])
    activity = commits
    for kind, rows in (("new", first.select("repo", "at")), ("merged", merged.select("repo", F.col("merged_at").alias("at"))),
                       ("closed", closed.select("repo", F.col("closed_at").alias("at")))):
        activity = activity.unionByName(rows.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    activity = activity.where("at is not null").withColumn("day", F.to_date("at"))
    covering = activity.join(_covering_releases(releases, activity.select("repo", "day")), ["repo", "day"])
    found = covering.withColumn("release_id", F.try_element_at(F.filter("releases", lambda r: r["published_at"] >= F.col("at")), F.lit(1))["release_id"])
    counts = found.where("release_id is not null").groupBy("release_id").agg(
        F.count_distinct("sha").alias("commits"), F.count_distinct("author").alias("committers"), F.count_if(F.col("kind") == "new").alias("committers_new"),
        F.count_if(F.col("kind") == "merged").alias("prs_merged"), F.count_if(F.col("kind") == "closed").alias("issues_closed"))
    return releases.join(counts, "release_id", "left").na.fill(0, counts.columns[1:])
