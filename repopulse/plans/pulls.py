"""Issues and pull requests over time: how long they stay unmerged, how many are open at a release, how soon they are answered, and their usual course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.periods import month_label
from repopulse.operators import lifecycle, patterns, survival
from repopulse.operators.state import current_state
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

SURVIVAL_DAYS = (1, 7, 30, 90)
COMMON_SHARE = 0.01


def merge_survival_monthly(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Share of pull requests still unmerged after 1, 7, 30 and 90 days, by repository and month of creation.

    Requests that are not merged yet, or were closed without a merge, count for as long as they have been
    watched, so recent months aren't too hopeful. A share is null until its days have passed for
    the month's first request.
    """
    prepare(spark)
    as_of = F.lit(window.as_of).cast("timestamp")
    prs = lifecycle.current_pull_requests(read_table(spark, tables_dir, "pull_requests"), columns=["created_at", "merged_at"]).where(F.col("created_at") < as_of)
    merged = F.coalesce(F.col("merged_at") <= as_of, F.lit(False))
    until = F.unix_timestamp(F.when(merged, F.col("merged_at")).otherwise(as_of))
    items = prs.select("repo", month_label("created_at").alias("period"), "created_at", merged.alias("ended"),
                       F.greatest(until - F.unix_timestamp("created_at"), F.lit(0)).alias("age"))
    shares = survival.lasting_share(items, ["repo", "period"], SURVIVAL_DAYS, "unmerged_")
    groups = items.groupBy("repo", "period").agg(F.count("*").alias("opened"), F.count_if("ended").alias("merged"), F.min("created_at").alias("first"))
    watched = F.unix_timestamp(as_of) - F.unix_timestamp("first")
    return groups.join(shares, ["repo", "period"]).select("repo", "period", "opened", "merged", *(
        F.when(watched >= n * survival.DAY, F.col(f"unmerged_{n}d")).alias(f"unmerged_{n}d") for n in SURVIVAL_DAYS))


def open_changes(prs: DataFrame, events: DataFrame) -> DataFrame:
    """When pull requests became open (``change`` 1) and stopped being open (-1), by ``repo`` and time ``at``.

    A request closes at every time its fetches or its events name, and reopens at its events; a closing counts
    last among changes of one time. What happened before a request was created decides its first state.
    """
    closings = prs.select("id", F.explode(F.array("closed_at", "merged_at")).alias("at"), F.lit(True).alias("closes"))
    logged = events.where(F.col("event").isin("closed", "merged", "reopened")).select(
        F.col("pull_request_id").alias("id"), F.col("created_at").alias("at"), (F.col("event") != "reopened").alias("closes"))
    known = lifecycle.current_pull_requests(prs, columns=["created_at"]).select("id", "repo", "created_at")
    changes = closings.where("at is not null").union(logged).join(known, "id")
    created = known.select("id", F.lit(None).cast("timestamp").alias("at"), F.lit(False).alias("closes"), "repo", "created_at")  # null sorts first
    states = changes.unionByName(created).groupBy("id", "repo", F.greatest("at", "created_at").alias("since")).agg(
        F.max_by("closes", F.struct("at", "closes")).alias("closed"))
    before = F.lag("closed", 1, True).over(Window.partitionBy("id").orderBy("since"))
    return states.select("repo", F.col("since").alias("at"), (before.cast("int") - F.col("closed").cast("int")).alias("change")).where("change != 0")


def pull_requests_open_at_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pull requests of its repository were open when each release came out.

    Changes are summed per day first. A release takes the sum of all earlier days and the changes up to its
    own time of that day, so a busy repository is spread over its days.
    """
    prepare(spark)
    releases = current_state(read_table(spark, tables_dir, "releases"), version_col="fetched_at").where("published_at is not null").select(
        F.col("id").alias("release_id"), "repo", "name", "published_at")
    changes = open_changes(read_table(spark, tables_dir, "pull_requests"), read_table(spark, tables_dir, "pull_request_events"))
    points = changes.groupBy("repo", "at").agg(F.sum("change").alias("change")).unionByName(
        releases.withColumn("at", F.col("published_at")), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("repo", "day").orderBy("at", F.col("release_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_day = points.withColumn("today", F.coalesce(F.sum("change").over(so_far), F.lit(0))).where("release_id is not null")
    earlier = Window.partitionBy("repo").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("repo", "day").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change")).select(
        "repo", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    return of_day.join(days, ["repo", "day"]).select("release_id", "repo", "name", "published_at", (F.col("before") + F.col("today")).alias("open_prs"))


def first_response_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new issues and pull requests another person answered, and after how many hours, by month of creation.

    The median is an answer's own time, found by counting: waiting times are counted per second before they are
    ordered, so a month with many items isn't sorted item by item.
    """
    prepare(spark)
    people = read_table(spark, tables_dir, "users").where("type = 'User'").select(F.col("id").alias("actor_id"))
    issues = lifecycle.current_issues(read_table(spark, tables_dir, "issues"), columns=["user_id", "created_at"])
    prs = lifecycle.current_pull_requests(read_table(spark, tables_dir, "pull_requests"), columns=["user_id", "created_at"])
    found = []
    for source, items, key in (("issues", issues, "issue_id"), ("pull_requests", prs, "pull_request_id")):
        events = read_table(spark, tables_dir, key.replace("_id", "_events")).join(people, "actor_id", "left_semi").select(
            F.col(key).alias("id"), "actor_id", F.col("created_at").alias("at"))
        own = items.select("id", "repo", "user_id", "created_at")
        answers = events.join(own, "id").where("at > created_at and not actor_id <=> user_id").groupBy("id").agg(F.min("at").alias("at"))
        found.append(own.join(answers, "id", "left").select(
            F.lit(source).alias("source"), "repo", month_label("created_at").alias("period"), (F.unix_timestamp("at") - F.unix_timestamp("created_at")).alias("waited")))
    key = ["source", "repo", "period"]
    waits = found[0].union(found[1]).groupBy(*key, "waited").agg(F.count("*").alias("items"))
    answered = F.when(F.col("waited").isNotNull(), F.col("items")).otherwise(0)
    upto = Window.partitionBy(*key).orderBy(F.col("waited").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = waits.select("*", F.sum(answered).over(upto).alias("upto"), F.sum(answered).over(Window.partitionBy(*key)).alias("answered"))
    return sums.groupBy(*key).agg(F.sum("items").alias("opened"), F.max("answered").alias("answered"),
                                  (F.min(F.when(F.expr("2 * upto >= answered and waited is not null"), F.col("waited"))) / 3600).alias("median_hours"))


def issue_event_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses of labels, closings and reopenings that at least one issue in a hundred takes."""
    prepare(spark)
    events = read_table(spark, tables_dir, "issue_events").dropDuplicates(["id"]).select(
        "issue_id", "created_at", "id", F.concat_ws(":", "event", "label").alias("item"))
    found = patterns.frequent_courses(events, "issue_id", ["created_at", "id"], "item", COMMON_SHARE)
    return found.withColumnRenamed("histories", "issues")
