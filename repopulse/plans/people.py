"""The people behind commits: names spelled alike, sessions of work, profiles, and who matters in the network of repositories."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import actors, identity, rank, sessions, similar_text
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.session import prepare
from repopulse.sources.tables import read_table

SESSION_PAUSE_SECONDS = 2 * 3600


def similar_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of author names that differ in one character at most, or in ASCII case only, with the identities of each."""
    prepare(spark)
    names = read_table(spark, tables_dir, "raw_authors").where("name != ''").groupBy("name").agg(F.count("*").alias("identities"))
    pairs = similar_text.one_edit_apart(names, "name")
    a = names.select(F.col("name").alias("a"), F.col("identities").alias("identities_a"))
    b = names.select(F.col("name").alias("b"), F.col("identities").alias("identities_b"))
    return pairs.join(a, "a").join(b, "b").select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", "identities_a", "identities_b")


def fork_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that two repositories share, as counts and shares of both histories, and when the last of them was written.

    Commits listed in the same set of repositories are counted first, so that pairs are formed once
    per different set and not once per commit.
    """
    prepare(spark)
    listed = read_table(spark, tables_dir, "commits").groupBy("repo", "sha").agg(F.max("author_date").alias("at"))
    sizes = listed.groupBy("repo").agg(F.count("*").alias("size"))
    sets = listed.groupBy("sha").agg(F.array_sort(F.collect_list(F.struct("repo", "at"))).alias("found")).where("size(found) > 1")
    each = sets.select(F.col("found.repo").alias("repos"), F.posexplode("found").alias("n", "own")).groupBy("repos", "n").agg(
        F.count("*").alias("shared"), F.max("own.at").alias("last"))
    counted = each.groupBy("repos").agg(F.max("shared").alias("shared"), F.array_sort(F.collect_list(F.struct("n", "last"))).alias("lasts"))
    first = counted.select("shared", "repos", "lasts", F.posexplode("repos").alias("i", "repo_a"))
    pairs = first.select("shared", "repo_a", F.expr("lasts[i].last").alias("last_a"), F.explode(
        F.slice(F.arrays_zip("repos", "lasts"), F.col("i") + 2, F.size("repos"))).alias("other"))
    met = pairs.groupBy("repo_a", F.col("other.repos").alias("repo_b")).agg(
        F.sum("shared").alias("shared"), F.max(F.greatest("last_a", "other.lasts.last")).alias("last_shared"))
    a, b = (sizes.select(F.col("repo").alias(f"repo_{k}"), F.col("size").alias(f"size_{k}")) for k in "ab")
    return met.join(a, "repo_a").join(b, "repo_b").select(
        "repo_a", "repo_b", "shared", (F.col("shared") / F.col("size_a")).alias("share_a"), (F.col("shared") / F.col("size_b")).alias("share_b"), "last_shared")


def contributor_rank(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """How central each author and repository is in the network of who commits where, by PageRank."""
    prepare(spark)
    commits = actors.commits_since(read_table(spark, tables_dir, "commits"), window.cutoff).where("author_id is not null")
    links = commits.groupBy(F.col("author_id").alias("a"), F.col("repo").alias("b")).agg(F.count_distinct("sha").alias("weight"))
    authors, repos = rank.rank_nodes(links)
    return authors.select(F.lit("author").alias("kind"), F.col("a").alias("id"), "links", "score").union(
        repos.select(F.lit("repo"), "b", "links", "score"))


def work_sessions(commits: DataFrame) -> DataFrame:
    """One row per session of an author: consecutive commits, in any repository, at most two hours apart."""
    rows = commits.where("author_id is not null").select("author_id", "repo", "sha", "author_date")
    return sessions.session_starts(rows, "author_id", "author_date", SESSION_PAUSE_SECONDS).groupBy("author_id", "started_at").agg(
        F.max("author_date").alias("ended_at"), F.count_distinct("sha").alias("commits"), F.count_distinct("repo").alias("repos"))


def commit_sessions(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Working sessions of all authors since the commit cutoff."""
    prepare(spark)
    return work_sessions(actors.commits_since(read_table(spark, tables_dir, "commits"), window.cutoff))


def contributor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits, repositories and active span of every person, whose identities are put together by shared names and emails.

    Identities that the identity table lacks are people of their own.
    """
    prepare(spark)
    commits = read_table(spark, tables_dir, "commits").where("raw_author is not null").groupBy("raw_author", "repo", "sha").agg(
        F.min("author_date").alias("first"), F.max("author_date").alias("last"))
    people = identity.identity_clusters(read_table(spark, tables_dir, "raw_authors")).select(F.col("id").alias("raw_author"), "cluster_id")
    owned = commits.join(people, "raw_author", "left").withColumn("person_id", F.coalesce("cluster_id", "raw_author"))
    by_repo = owned.groupBy("person_id", "repo").agg(F.count_distinct("sha").alias("n"))
    main = by_repo.groupBy("person_id").agg(F.count("*").alias("repos"), F.min(F.struct(-F.col("n"), "repo"))["repo"].alias("main_repo"))
    totals = owned.groupBy("person_id").agg(
        F.count_distinct("raw_author").alias("identities"), F.count_distinct("sha").alias("commits"),
        F.min("first").alias("first_commit"), F.max("last").alias("last_commit"))
    return totals.join(main, "person_id").select("person_id", "identities", "repos", "commits", "first_commit", "last_commit", "main_repo")


def refetch_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, identities, issues and pull requests that other tables mention and the collector lacks."""
    prepare(spark)
    mentions = {
        "raw_authors": [("commits", "author_date", ["raw_author", "raw_committer"])],
        "users": [("stars", "starred_at", ["user_id"]), ("issues", "created_at", ["user_id"]), ("pull_requests", "created_at", ["user_id"]),
                  ("issue_events", "created_at", ["actor_id"]), ("pull_request_events", "created_at", ["actor_id"])],
        "issues": [("issue_events", "created_at", ["issue_id"])],
        "pull_requests": [("pull_request_events", "created_at", ["pull_request_id"])],
    }
    missing = []
    for target, places in mentions.items():
        rows = [read_table(spark, tables_dir, table).select("repo", F.col(time).alias("at"), F.explode(F.array(*columns).cast("array<string>")).alias("id"))
                for table, time, columns in places]
        last = functools.reduce(DataFrame.union, rows).where("id is not null").groupBy("id", "repo").agg(F.max("at").alias("at"))
        known = read_table(spark, tables_dir, target).select(F.col("id").cast("string").alias("id"))
        missing.append(last.join(known, "id", "left_anti").groupBy("id").agg(F.count("*").alias("repos"), F.max("at").alias("last_mentioned"))
                       .select(F.lit(target).alias("target"), "*"))
    return functools.reduce(DataFrame.union, missing)
