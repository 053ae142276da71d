"""Known answers for single formulas, and properties of the derived columns."""

import pytest
from pyspark.sql import functions as F

from liftwise.functions import columns as C
from liftwise.operators import strength
from liftwise.operators.documents import one_decimal


def scalar(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


@pytest.mark.parametrize(
    "w,r,expected",
    [(155.0, 10, 206.72179247799411), (265.0, 5, 298.15481548154816), (275.0, 5, 309.4059405940594),
     (95.0, 10, 126.70045345425446), (150.0, 1, 150.0), (150.0, 12, 210.0), (0.0, 5, 0.0), (100.0, 0, 0.0)],
)
def test_one_rep_max(spark, w, r, expected):
    assert scalar(spark, C.one_rep_max(F.lit(w), F.lit(r))) == expected


def test_training_zones_round_half_even(spark):
    rec = spark.createDataFrame([(1, "Bench Press (Barbell)", 206.72179247799411, 3)], "athlete_id long, lift string, estimated_1rm double, total_sets long")
    z = {r.zone: (r.low, r.high) for r in strength.training_zones(rec).collect()}
    assert z == {"hypertrophy": (134, 165), "strength": (165, 186), "power": (62, 124)}


def test_goal_clock(spark):
    days, progress = strength.goal_clock("2025-12-03 16:04:00")
    assert scalar(spark, days) == 27
    assert scalar(spark, progress) == pytest.approx(92.05479452054794)


@pytest.mark.parametrize(
    "title,expected",
    [("Seated Cable Row - Bar Grip", "seated_cable_row___bar_grip"), ("Bench Press (Barbell)", "bench_press_barbell"),
     ("Lat Pulldown / Wide, \"Pro\"", "lat_pulldown___wide_pro")],
)
def test_slug(spark, title, expected):
    assert scalar(spark, C.slug(F.lit(title))) == expected


def test_rep_range_bounds(spark):
    assert [scalar(spark, C.rep_range(F.lit(r))) for r in (0, 5, 6, 12, 13)] == [
        "Heavy (1-5)", "Heavy (1-5)", "Moderate (6-12)", "Moderate (6-12)", "High (13+)"]


def test_time_parse_rejects_other_layouts(spark):
    texts = ["7 Jul 2025, 07:05", "30 Aug 2023, 17:25", "2025-07-07 07:05", "07/07/2025 07:05", "", None, "31 Feb 2025, 07:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(C.parse_export_time(F.col("t")).alias("p")).collect()]
    assert [g is not None for g in got] == [True, True, False, False, False, False, False]
    assert str(got[0]) == "2025-07-07 07:05:00"


def test_ratio_guards_zero(spark):
    assert scalar(spark, C.ratio(F.lit(3.0), F.lit(0.0))) == 0.0
    assert scalar(spark, C.pct_change(F.lit(120.0), F.lit(100.0))) == pytest.approx(20.0)


def test_slices_and_date_window(spark):
    from liftwise.operators import filters

    df = spark.createDataFrame(
        [(1, "2025-01", "2025-01-06"), (1, "2025-02", "2025-02-01"), (2, "2025-03", "2025-03-31")],
        "athlete_id long, month string, date string",
    ).withColumn("date", F.to_date("date"))
    assert filters.slice_sets(df, month="2025-01").count() == 1
    assert filters.slice_sets(df, month=["2025-01", "2025-03"], athlete_id=2).count() == 1
    assert filters.date_window(df, "2025-02-01").count() == 2
    assert filters.date_window(df, "2025-01-06", "2025-02-01").count() == 2
    with pytest.raises(ValueError):
        filters.slice_sets(df, weight=1)


def test_transforms_compose_to_the_prepared_columns(spark):
    from liftwise.functions import transforms as T

    rows = [("Push", "7 Jul 2025, 07:05", "7 Jul 2025, 08:05", "Bench Press (Barbell)", None, 150.0, 12),
            ("Push", "7 Jan 2025, 07:05", "7 Jan 2025, 07:35", "Plank", None, float("nan"), None)]
    df = spark.createDataFrame(rows, "title string, start_time string, end_time string, exercise_title string, exercise_notes string, weight_lbs double, reps int")
    out = (
        df.transform(T.parse_times).transform(T.fill_missing).transform(T.with_volume).transform(T.with_duration)
        .transform(T.with_calendar).transform(T.with_quarter).transform(T.with_period)
        .transform(lambda d: T.with_category(d, [(1, "Chest", "bench press"), (2, "Core", "plank")]))
        .transform(T.with_1rm).transform(T.with_epley_1rm).transform(T.with_rep_range).transform(T.with_slug)
    )
    got = {r.exercise_title: r for r in out.collect()}
    bench, plank = got["Bench Press (Barbell)"], got["Plank"]
    assert (bench.volume, bench.workout_duration, bench.quarter, bench.period, bench.category) == (1800.0, 60.0, "Q3", "Later", "Chest")
    assert (bench.estimated_1rm, bench.epley_1rm, bench.rep_range, bench.slug) == (210.0, 210.0, "Moderate (6-12)", "bench_press_barbell")
    assert (plank.weight_lbs, plank.reps, plank.exercise_notes, plank.period, plank.month) == (0.0, 0, "", "Q1", "2025-01")


def test_one_decimal_rounds_as_python_does(spark):
    values = [72.45, 72.35, 0.25, 1234.55, -1.25, 0.0, 99.95, 2.675]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", one_decimal(F.col("v")).alias("r")).collect()
    assert {r.v: r.r for r in rows} == {v: round(v, 1) for v in values}
