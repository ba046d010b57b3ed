import datetime as dt

import pytest

from repopulse.functions.periods import display_label, month_label, week_label
from repopulse.operators.spine import day_spine, period_spine


def _labels(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_week_labels_are_monday_based_and_split_at_new_year(spark):
    days = [dt.datetime(2024, 12, 30), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5, 23, 59, 59),
            dt.datetime(2025, 1, 6), dt.datetime(2022, 1, 2), dt.datetime(2022, 1, 3)]
    assert _labels(spark, week_label, days) == ["2024-W53", "2025-W00", "2025-W00", "2025-W01", "2022-W00",
                                                "2022-W01"]


def test_week_labels_equal_strftime_for_every_day_of_a_decade(spark):
    first = dt.date(2016, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(3653)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.orderBy("d").select(week_label("d")).collect()]
    assert got == [d.strftime("%Y-W%W") for d in days]


def test_null_time_gives_null_label(spark):
    assert _labels(spark, week_label, [None]) == [None]
    assert _labels(spark, month_label, [None]) == [None]


def test_month_label_uses_utc(spark):
    assert _labels(spark, month_label, [dt.datetime(2023, 8, 31, 23, 59, 59)]) == ["2023-08"]


@pytest.mark.parametrize("label,expected", [
    ("2023-08", "2023-Aug"),
    ("2023-W41", "2023-W41"),
    ("2023-01-01", "2023-01-01"),
    ("2023-Q1", "2023-Q1"),
    ("2023-13", "2023-13"),
    ("2024-12", "2024-Dec"),
])
def test_display_labels(spark, label, expected):
    df = spark.createDataFrame([(label,)], "p string")
    assert df.select(display_label("p")).first()[0] == expected


def test_spines_of_the_reporting_window(spark):
    days = day_spine(spark, "2022-03-16", "2026-12-28")
    assert days.count() == 1749
    weeks = period_spine(spark, "2022-03-16", "2026-12-28", "weekly").orderBy("frame").collect()
    assert len(weeks) == 254
    assert (weeks[0]["period"], weeks[0]["frame"]) == ("2022-W11", 1)
    assert weeks[-1]["period"] == "2026-W52"
    assert [w["frame"] for w in weeks] == list(range(1, 255))
    assert [w["period"] for w in weeks] == sorted(w["period"] for w in weeks)
    months = period_spine(spark, "2022-03-16", "2026-12-28", "monthly").orderBy("frame").collect()
    assert len(months) == 58 and months[0]["period"] == "2022-03" and months[-1]["period"] == "2026-12"


def test_spine_with_start_after_as_of_is_the_start_alone(spark):
    rows = day_spine(spark, "2025-02-01", "2025-01-01").collect()
    assert [r["day"] for r in rows] == [dt.date(2025, 2, 1)]


def test_split_week_gives_consecutive_frames(spark):
    rows = period_spine(spark, "2024-12-23", "2025-01-19", "weekly").orderBy("frame").collect()
    assert [(r["period"], r["frame"]) for r in rows] == [
        ("2024-W52", 1), ("2024-W53", 2), ("2025-W00", 3), ("2025-W01", 4), ("2025-W02", 5)]
