import datetime as dt

from pyspark.sql import functions as F

from repopulse.plans import retention


def test_predictions_beat_the_overall_share(spark, sf001):
    rows = retention.committer_return_model(spark, sf001)
    own = rows.select(F.col("returned").cast("double").alias("y"), "probability").toPandas()
    assert own["probability"].between(0, 1).all()
    assert ((own["probability"] - own["y"]) ** 2).mean() < ((own["y"].mean() - own["y"]) ** 2).mean()


def test_later_commits_change_no_probability(spark):
    # Made-up activity: even authors commit every 20 days, odd ones stop after their first day.
    at = dt.date(2024, 6, 1)
    rows = [("a/b", f"p{i}", at - dt.timedelta(days=900 - i * 11 - k * 20)) for i in range(60) for k in range(60 if i % 2 == 0 else 1)]
    days = spark.createDataFrame(rows, "repo string, author_id string, day date")
    whole = {r.author_id: r for r in retention.return_probabilities(days, at).collect()}
    before = {r.author_id: r for r in retention.return_probabilities(days.where(F.col("day") < F.lit(at)), at).collect()}
    assert whole.keys() == before.keys() and any(r.returned for r in whole.values()) and not any(r.returned for r in before.values())
    assert all(abs(whole[k].probability - before[k].probability) < 1e-9 for k in whole)


def test_without_history_the_chance_is_even(spark):
    days = spark.createDataFrame([("a/b", "p", dt.date(2024, 5, 1))], "repo string, author_id string, day date")
    assert [tuple(r) for r in retention.return_probabilities(days, dt.date(2024, 6, 1)).collect()] == [("a/b", "p", False, 0.5)]
