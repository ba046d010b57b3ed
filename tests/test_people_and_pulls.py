"""Hand-worked values and brute-force comparisons of the queries on people, pull requests and popularity. All rows are made up."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from repopulse.operators import lifecycle, patterns, rank, segments, sessions, similar_text, survival
from repopulse.plans import people, popularity, pulls
from repopulse.schemas import TABLES

START = dt.datetime(2024, 1, 1)


def at(days=0.0, seconds=0):
    return START + dt.timedelta(days=days, seconds=seconds)


def write(spark, folder, name, rows):
    """A table of which the rows name only some columns."""
    fields = TABLES[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_unfinished_items_count_as_long_as_they_were_watched(spark):
    day = survival.DAY
    rows = [("a", day, True), ("a", 2 * day, False), ("a", 3 * day, True), ("a", 400 * day, False), ("b", 0, False)]
    items = spark.createDataFrame(rows, "k string, age bigint, ended boolean")
    found = {r.k: r for r in survival.lasting_share(items, ["k"], [1, 7], "left_").collect()}
    assert found["a"].left_1d == pytest.approx(3 / 4)
    assert found["a"].left_7d == pytest.approx(3 / 4 * 1 / 2)  # one of the two still watched after two days
    assert (found["b"].left_1d, found["b"].left_7d) == (1, 1)


def test_releases_count_open_pull_requests(spark, tmp_path):
    pr = {"updated_at": at(90), "state": "open", "number": 1, "title": "t", "repo": "o/r"}
    write(spark, tmp_path, "pull_requests", [
        {**pr, "id": 1, "created_at": at(0)},  # open all the time
        {**pr, "id": 2, "created_at": at(1), "closed_at": at(3)},  # closed, reopened at 5, closed for good at 7
        {**pr, "id": 2, "created_at": at(1), "closed_at": at(7), "updated_at": at(91)},
        {**pr, "id": 3, "created_at": at(6), "closed_at": at(2)},  # a wrong clock: closed before it was created
        {**pr, "id": 4, "created_at": at(0), "repo": "o/other"}])
    event = {"repo": "o/r", "pull_request_id": 2}
    write(spark, tmp_path, "pull_request_events", [
        {**event, "id": 1, "event": "reopened", "created_at": at(5)}, {**event, "id": 1, "event": "reopened", "created_at": at(5)},
        {**event, "id": 2, "event": "reopened", "created_at": at(7)},  # at the same time as the closing, which is last
        {**event, "id": 3, "event": "reopened", "created_at": at(1), "pull_request_id": 99}])
    days = [-1, 0, 1, 2, 3, 4, 5, 6.5, 7, 8]
    write(spark, tmp_path, "releases", [{"id": i, "repo": "o/r", "name": str(d), "prerelease": False, "published_at": at(d), "fetched_at": at(99)} for i, d in enumerate(days)])
    found = {r.name: r.open_prs for r in pulls.pull_requests_open_at_release(spark, str(tmp_path)).collect()}
    assert [found[str(d)] for d in days] == [0, 1, 2, 2, 1, 1, 2, 2, 1, 1]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abA é", k=rng.randint(1, 6))) for _ in range(250)} | {"Ana", "ana ", "Aan", "🙂", "🙂🙂", "common name", "common Name", "common nam"}
    found = {(r.a, r.b): r.edits for r in similar_text.one_edit_apart(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()}
    folded = {n: "".join(c.lower() if c.isascii() else c for c in n) for n in names}
    ordered = sorted(names, key=str.encode)
    want = {(a, b): distance(folded[a], folded[b]) for a, b in itertools.combinations(ordered, 2)}
    assert found == {pair: n for pair, n in want.items() if n < 2}


def test_rank_equals_the_solved_equations(spark):
    rng = random.Random(1)
    links = {(f"a{rng.randint(0, 40)}", f"b{rng.randint(0, 6)}"): rng.randint(1, 50) for _ in range(120)}
    links |= {("bot", f"b{i}"): 1000 for i in range(7)} | {("alone", "apart"): 1}
    nodes = sorted({("a", a) for a, _ in links} | {("b", b) for _, b in links})
    weights = np.zeros((len(nodes),) * 2)
    for (a, b), w in links.items():
        i, j = nodes.index(("a", a)), nodes.index(("b", b))
        weights[i, j] = weights[j, i] = w
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    sides = rank.rank_nodes(spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "a string, b string, weight long"))
    found = {(k, r[0]): (r.score, r.links) for k, side in zip("ab", sides) for r in side.collect()}
    assert [found[n][0] for n in nodes] == pytest.approx(want, rel=5e-4)
    assert found["a", "bot"][1] == 7
    assert sum(side.count() for side in rank.rank_nodes(spark.createDataFrame([], "a string, b string, weight long"))) == 0


def test_sessions_cross_midnight_and_end_after_two_hours(spark):
    hour = 3600
    times = [22 * hour, 23 * hour, 25 * hour, 27 * hour, 29 * hour + 1, 80 * hour, 80 * hour]
    rows = spark.createDataFrame([("x", at(seconds=t)) for t in times] + [("y", at(seconds=26 * hour))], "who string, t timestamp")
    found = sorted((r.who, r.t, r.started_at) for r in sessions.session_starts(rows, "who", "t", 2 * hour).collect())
    first = at(seconds=22 * hour)
    assert [r[2] for r in found] == [first] * 4 + [at(seconds=29 * hour + 1)] + [at(seconds=80 * hour)] * 2 + [at(seconds=26 * hour)]


def cheapest(values, penalty):
    """All cuts of a short series, compared by cost, number of segments and starts."""
    found = []
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, len(values)), n) for n in range(len(values))):
        starts = [0, *inner]
        cost = sum(np.var(values[a:b]) * (b - a) + penalty for a, b in zip(starts, [*inner, len(values)]))
        found.append((round(cost, 6), len(starts), starts))
    return min(found)[2]


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for _ in range(60):
        values = rng.integers(0, 4, rng.integers(1, 11)).astype(float)
        assert segments.cut_series(values, 1.0) == cheapest(values, 1.0), values
    burst = np.r_[np.zeros(100), np.full(3, 20.0), np.zeros(100)]
    assert segments.cut_series(burst, 12.0) == [0, 100, 103]


def test_quiet_spells(spark):
    # Quiet after day 0; closed on day 40 until day 100; active again on day 129, and the last spell is too short.
    rows = [(1, at(0), 0), (1, at(40), 2), (1, at(40), 1), (1, at(60), 0), (1, at(100), 1), (1, at(130), 0), (1, at(130), 0), (2, at(139), 0), (3, at(110), 0)]
    found = lifecycle.quiet_spells(spark.createDataFrame(rows, "id long, at timestamp, effect int"), 30, "2024-05-20").collect()
    assert sorted((r.id, r.quiet_since, r.alert_at) for r in found) == [(1, at(0), at(30)), (1, at(100), at(130)), (3, at(110), at(140))]


def test_courses_equal_all_subsequences(spark):
    rng = random.Random(9)
    histories = [rng.choices("abc", k=rng.randint(1, 6)) for _ in range(40)] + [["d"]]
    rows = [(n, i, x) for n, history in enumerate(histories) for i, x in enumerate(history)]
    rng.shuffle(rows)
    found = patterns.frequent_courses(spark.createDataFrame(rows, "k long, n long, x string"), "k", ["n"], "x", 0.2).collect()
    counts = {}
    for history in histories:
        for pattern in {p for size in range(1, 7) for p in itertools.combinations(history, size)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    assert {tuple(r.pattern): r.histories for r in found} == {p: n for p, n in counts.items() if n >= 0.2 * len(histories)}
    assert patterns.frequent_courses(spark.createDataFrame([], "k long, n long, x string"), "k", ["n"], "x", 0.2).count() == 0


def test_profiles_rollup_and_segments_on_small_tables(spark, tmp_path):
    commit = {"committer_date": at(0), "message": "m"}
    write(spark, tmp_path, "raw_authors", [{"id": "i1", "name": "Ann", "email": "a@x"}, {"id": "i2", "name": "Ann", "email": "b@x"}, {"id": "i3", "name": None, "email": "B@x"}])
    write(spark, tmp_path, "commits", [
        {**commit, "sha": s, "repo": r, "raw_author": a, "author_date": at(d)} for s, r, a, d in [
            ("1", "o/r", "i1", 0), ("1", "o/r", "i1", 0), ("1", "o/fork", "i1", 0), ("2", "o/fork", "i3", 40), ("3", "p", "gone", 5), ("4", "p", None, 6)]])
    write(spark, tmp_path, "users", [{"id": i, "login": "u", "type": "User", "created_at": at(0)} for i in range(400)])
    write(spark, tmp_path, "stars", [{"user_id": i, "repo": "o/r", "starred_at": at(7 * (i % 3))} for i in range(400)])
    found = {r.person_id: tuple(r)[1:] for r in people.contributor_profiles(spark, str(tmp_path)).collect()}
    assert found == {"i1": (2, 2, 2, at(0), at(40), "o/fork"), "gone": (1, 1, 1, at(5), at(5), "p")}
    totals = {(r.owner, r.repo, r.period): tuple(r)[3:] for r in popularity.activity_rollup(spark, str(tmp_path)).collect()}
    assert totals["o", "*", "*"][:2] == (3, 2) and totals["*", "*", "*"][0] == 5 and totals["p", "p", "2024-01"] == (2, 1, 0)
    assert totals["*", "*", "*"][2] == pytest.approx(400, rel=0.05) and len(totals) == 15
    series = popularity.star_change_points(spark, str(tmp_path)).orderBy("start_week").collect()
    assert [(r.weeks, r.stars) for r in series] == [(93, 0), (3, 400), (153, 0)]
    assert series[1].start_week == dt.date(2024, 1, 1) and series[-1].end_week == dt.date(2026, 12, 21)
    assert series[0].start_week == dt.date(2022, 3, 21)
