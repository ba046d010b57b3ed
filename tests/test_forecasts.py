import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from repopulse.plans import forecasts
from repopulse.plans.window import DEFAULT_WINDOW, ReportWindow
from repopulse.sources.tables import read_table


def test_holt_tracks_a_trend_and_never_goes_negative():
    series = np.arange(40, dtype=float) * 2 + 5
    out = forecasts.holt_forecast(series, 4, alpha=0.8, beta=0.5, damping=1.0)
    assert np.allclose(out, [85, 87, 89, 91], atol=1.0)
    assert (forecasts.holt_forecast(np.array([9, 6, 3, 0, 0, 0.0]), 6) >= 0).all()


def test_forecast_holdout_beats_zero_and_matches_a_steady_series(spark):
    # Made-up weekly histories: one repository steady at 10 stars a week, one growing by 1 a week.
    rows = [("steady", f"p{i:03d}", i + 1, 10) for i in range(60)] + \
           [("growing", f"p{i:03d}", i + 1, i) for i in range(60)]
    history = spark.createDataFrame(rows, "repo string, period string, frame int, stars_new long")
    fc = {(r["repo"], r["step"]): r["stars_forecast"]
          for r in forecasts.forecast_stars(history, 4, "2026-12-28").collect()}
    assert all(abs(fc[("steady", k)] - 10) < 0.5 for k in range(1, 5))
    assert fc[("growing", 1)] > 55


def test_star_forecast_over_the_tables(spark, sf001):
    out = forecasts.star_growth_forecast(spark, sf001, horizon=6)
    repos = read_table(spark, sf001, "stars").select("repo").distinct().count()
    assert out.count() == repos * 6
    assert out.where(F.col("stars_forecast") < 0).count() == 0
    assert {r["period"] for r in out.where(F.col("step") == 1).collect()} == {"2027-W01"}


def test_only_full_weeks_count(spark):
    # Made-up stars: on the Wednesday the window opens, in two full weeks (one over New Year), and on its last Monday.
    days = ["2025-12-17", "2025-12-22", "2025-12-28", "2025-12-29", "2026-01-04", "2026-01-05"]
    stars = spark.createDataFrame([("o/r", i, dt.datetime.fromisoformat(d)) for i, d in enumerate(days)], "repo string, user_id long, starred_at timestamp")
    users = spark.createDataFrame([(i, "User") for i in range(6)], "id long, type string")
    history = forecasts.weekly_star_history(stars, users, ReportWindow("2025-12-17", "2026-01-05"))
    assert sorted(map(tuple, history.collect())) == [("o/r", 1, 2), ("o/r", 2, 2)]
    assert forecasts.weekly_star_history(stars, users, ReportWindow("2025-12-17", "2025-12-20")).count() == 0


def test_forecasts_beat_the_mean_of_the_last_four_weeks(spark, data_root):
    history = forecasts.weekly_star_history(
        read_table(spark, f"{data_root}/sf0.1", "stars"), read_table(spark, f"{data_root}/sf0.1", "users"), DEFAULT_WINDOW).toPandas()
    model, plain = [], []
    for _, rows in history.sort_values("frame").groupby("repo"):
        weeks = rows["stars_new"].to_numpy(float)
        for now in range(150, len(weeks) - 8, 8):
            model.append(np.abs(forecasts.fitted_forecast(weeks[:now], 8) - weeks[now:now + 8]).mean())
            plain.append(np.abs(weeks[now - 4:now].mean() - weeks[now:now + 8]).mean())
    assert np.mean(model) < 0.95 * np.mean(plain)


def test_merge_model_learns_a_planted_signal(spark):
    # Made-up pull requests: drafts and one repository merge much more slowly.
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        repo = "slow/r" if i % 3 == 0 else "fast/r"
        draft = bool(i % 4 == 0)
        hours = (40.0 if repo == "slow/r" else 2.0) * (8.0 if draft else 1.0) * float(rng.lognormal(0, 0.3))
        created = start + dt.timedelta(hours=i * 3)
        rows.append((i, repo, i % 50, draft, created, created, created + dt.timedelta(hours=hours)))
    prs = spark.createDataFrame(rows, "id long, repo string, user_id long, draft boolean, created_at timestamp, "
                                      "updated_at timestamp, merged_at timestamp").withColumn(
        "closed_at", F.col("merged_at"))
    users = spark.createDataFrame([(u, "User") for u in range(50)], "id long, type string")
    scored, model = forecasts.fit_merge_time_model(forecasts.merge_features(prs, users))
    assert "slow/r" not in {value for values in model.stages[0].labelsArray for value in values}  # no list of all repositories
    err = {r["split"]: r for r in forecasts.holdout_error(scored).collect()}
    assert err["test"]["model_mae"] < 0.5 * err["test"]["baseline_mae"]


def test_merge_model_is_no_worse_than_the_mean_on_held_out_rows(spark, sf001):
    scored, _ = forecasts.fit_merge_time_model(
        forecasts.merge_features(read_table(spark, sf001, "pull_requests"), read_table(spark, sf001, "users")))
    test = [r for r in forecasts.holdout_error(scored).collect() if r["split"] == "test"][0]
    assert test["model_mae"] <= 1.05 * test["baseline_mae"]
