"""Known answers on a small hand-written export, read through the CSV source."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from liftwise.operators import balance, prepare, strength, summary, timeline
from liftwise.sources import csv_exports

# A made-up export of one athlete: a same-day double session, a session passing
# midnight, bodyweight and carry sets, notes with a comma and quotes.
EDGE_CSV = '''title,start_time,end_time,exercise_title,exercise_notes,set_index,set_type,weight_lbs,reps,distance_miles,duration_seconds,rpe
Push,"2 Oct 2025, 18:00","2 Oct 2025, 18:45",Bench Press (Barbell),,0,normal,150,1,,,
Push,"2 Oct 2025, 18:00","2 Oct 2025, 18:45",Plank,,0,normal,,,,60,
Push,"7 Jul 2025, 07:05","7 Jul 2025, 08:05",Bench Press (Barbell),"paused, ""slow""",0,warmup,45,10,,,
Push,"7 Jul 2025, 07:05","7 Jul 2025, 08:05",Bench Press (Barbell),"paused, ""slow""",1,normal,150,12,,,8.5
Push,"7 Jul 2025, 07:05","7 Jul 2025, 08:05",Incline Bench Press (Dumbbell),,0,normal,60,15,,,
Mixed,"31 Mar 2025, 23:30","1 Apr 2025, 00:20",Romanian Deadlift (Barbell),,0,normal,135,6,,,
Mixed,"31 Mar 2025, 23:30","1 Apr 2025, 00:20",Squat (Barbell),,0,warmup,95,5,,,
Mixed,"31 Mar 2025, 23:30","1 Apr 2025, 00:20",Farmers Walk,,0,normal,100,,0.02,,
Push,"6 Jan 2025, 18:00","6 Jan 2025, 18:30",Pull Up,,0,normal,,8,,,
Push,"6 Jan 2025, 08:00","6 Jan 2025, 08:40",Bench Press (Barbell),,0,normal,125,12,,,
Push,"20 Dec 2024, 09:00","20 Dec 2024, 09:30",T Bar Row,,0,normal,90,10,,,
'''

RULES = [
    (1, "Chest", "bench press"), (12, "Back", "pull up"), (15, "Back", "t bar row"),
    (17, "Legs", "deadlift"), (25, "Legs", "squat"), (46, "Core", "plank"),
]


@pytest.fixture(scope="module")
def sets(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    with open(os.path.join(folder, "workout_data.csv"), "w") as f:
        f.write(EDGE_CSV)
    lines = csv_exports.read_exports(spark, folder, athlete_id=1)
    return prepare.prepare_sets(lines, RULES).cache()


def one(df, **eq):
    for k, v in eq.items():
        df = df.where(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_csv_reads_quoted_notes(sets):
    notes = {r.exercise_notes for r in sets.collect()}
    assert 'paused, "slow"' in notes and "" in notes


def test_totals_fill_missing_measures(sets):
    r = one(summary.overall_totals(sets))
    assert (r.total_exercises, r.total_sets, r.total_volume) == (8, 11, 6985.0)


def test_category_volumes(sets):
    vol = {r.category: r.total_volume for r in summary.category_stats(sets).collect()}
    assert vol == {"Chest": 4800.0, "Legs": 1285.0, "Back": 900.0, "Core": 0.0, "Other": 0.0}


def test_year_titles_against_sessions(sets):
    r = one(timeline.time_analysis(sets), grain="year", bucket="2025")
    assert (r.workouts, r.sets, r.volume, r.duration_minutes) == (2, 10, 6085.0, 785.0)


def test_sessions_merge_same_day_and_pass_midnight(sets):
    s = {str(r.date): r.minutes for r in timeline.sessions(sets).collect()}
    assert s["2025-01-06"] == 630.0 and s["2025-03-31"] == 50.0


def test_first_row_session_length(sets):
    m = {r.period: r.minutes for r in timeline.avg_session_minutes(sets).collect()}
    assert m == {"Q1": 40.0, "Later": 52.5}


def test_pr_comparison_needs_both_periods(sets):
    r = one(strength.pr_comparison(sets))
    assert r.exercise_title == "Bench Press (Barbell)"
    assert (r.q1_max_1rm, r.later_max_1rm) == pytest.approx((175.0, 210.0))
    assert r.gain_pct == pytest.approx(20.0)


def test_pr_flags_every_tie(sets):
    flagged = strength.flag_pr_sets(sets).where("is_pr").collect()
    assert len(flagged) == 6
    assert sum(1 for r in flagged if r.exercise_title == "Bench Press (Barbell)") == 2


def test_lift_definitions(sets):
    big = {r.exercise_title: r.lift for r in strength.big_three_sets(sets).collect()}
    assert "Romanian Deadlift (Barbell)" not in big and big["Squat (Barbell)"] == "squat"
    fam = strength.family_sets(sets).where(F.col("exercise_title") == "Romanian Deadlift (Barbell)")
    assert sorted(r.lift for r in fam.collect()) == ["Deadlift", "Romanian Deadlift"]


def test_quarter_change_skips_missing_quarter(sets):
    q = {r.quarter: (r.volume, r.change_pct) for r in timeline.quarter_volume_change(sets).collect()}
    assert q["Q1"] == (2785.0, None)
    assert q["Q3"][0] == 3150.0 and round(q["Q3"][1], 1) == 13.1
    assert q["Q4"][0] == 150.0 and round(q["Q4"][1], 1) == -95.2


def test_push_pull_without_pull_volume(sets):
    v = one(balance.balance_verdicts(sets), scope="year", axis="push_pull")
    assert v.ratio == 0.0 and v.verdict == "needs_push"


def test_goal_fallbacks_and_absent_lifts(sets):
    g = {r.lift: r for r in strength.goal_progress(sets).collect()}
    bench = g["Bench Press (Barbell)"]
    assert (bench.baseline_1rm, bench.goal_1rm, bench.progress_percentage) == pytest.approx((175.0, 210.0, 100.0))
    assert bench.status == "achieved" and bench.days_remaining == 27
    squat = g["Squat (Barbell)"]
    assert squat.progress_percentage == 0.0 and squat.status == "building_foundation"
    assert g["Deadlift (Barbell)"].status == "no_data" and g["Overhead Press (Barbell)"].status == "no_data"


def test_normal_or_all_sets(sets):
    rows = strength.main_lift_rows(sets).collect()
    types = {(r.exercise_title, r.set_type) for r in rows}
    assert ("Squat (Barbell)", "warmup") in types
    assert ("Bench Press (Barbell)", "warmup") not in types


def test_workouts_by_session_counts_title_and_date(sets):
    by_title = one(timeline.time_analysis(sets), grain="year", bucket="2025")
    by_session = one(timeline.time_analysis(sets, count_by="session"), grain="year", bucket="2025")
    assert (by_title.workouts, by_session.workouts) == (2, 4)


def test_recency_by_file_order(sets):
    rows = strength.main_lift_rows(sets).where(F.col("lift") == "Bench Press (Barbell)")
    by_time = {r.lift: r.current_1rm for r in strength.recent_best(rows, 1).collect()}
    by_file = {r.lift: r.current_1rm for r in strength.recent_best(rows, 1, recency="file").collect()}
    assert by_time["Bench Press (Barbell)"] == 150.0
    assert by_file["Bench Press (Barbell)"] == 175.0


def test_folder_of_exports_keeps_copies_and_names(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name in ("workout_data.csv", "Dec 3, 2025.csv"):
        with open(os.path.join(folder, name), "w") as f:
            f.write(EDGE_CSV)
    lines = csv_exports.with_provenance(csv_exports.read_exports(spark, folder, athlete_id=7))
    names = {r.file_source: r.n for r in lines.groupBy("file_source").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert names == {"workout_data.csv": 11, "Dec 3, 2025.csv": 11}
    assert {r.file_date for r in lines.select("file_date").distinct().collect()} == {"workout_data", "Dec 3, 2025"}
    assert lines.select("file_id").distinct().count() == 2
    assert sorted(r.line_no for r in lines.where(F.col("file_source") == "workout_data.csv").collect()) == list(range(1, 12))


def test_union_of_layouts_aligns_by_name(spark):
    folder_a, folder_b = tempfile.mkdtemp(prefix="layout-a-"), tempfile.mkdtemp(prefix="layout-b-")
    with open(os.path.join(folder_a, "a.csv"), "w") as f:
        f.write("title,start_time,end_time,exercise_title,set_index,set_type,weight_lbs,reps\n"
                'Push,"7 Jul 2025, 07:05","7 Jul 2025, 08:05",Bench Press (Barbell),0,normal,100,5\n')
    with open(os.path.join(folder_b, "b.csv"), "w") as f:
        f.write("reps,weight_lbs,set_type,set_index,exercise_title,end_time,start_time,title\n"
                '8,60,normal,0,Pull Up,"8 Jul 2025, 08:05","8 Jul 2025, 07:05",Pull\n')
    both = csv_exports.union_exports(
        csv_exports.read_exports(spark, folder_a, athlete_id=1), csv_exports.read_exports(spark, folder_b, athlete_id=1)
    )
    got = {r.exercise_title: (r.weight_lbs, r.reps, r.exercise_notes) for r in both.collect()}
    assert got == {"Bench Press (Barbell)": (100.0, 5, None), "Pull Up": (60.0, 8, None)}


def test_month_summary_modes(sets):
    summ = timeline.monthly_summary(sets)
    assert timeline.summary_for_month(summ, month="2025-07").first().volume == 45 * 10 + 150 * 12 + 60 * 15
    fallback = timeline.summary_for_month(summ, as_of="2025-09-15").first()
    assert fallback.month == "2025-07"
    none = timeline.summary_for_month(summ, month="2025-08").collect()
    assert len(none) == summ.select("athlete_id").distinct().count()
    assert all(r[1:] == ("2025-08", 0, 0, 0.0, 0.0, []) for r in none)


def test_date_pages(sets):
    dates = timeline.training_dates(sets)
    first = [str(r.date) for r in timeline.page_dates(dates, 0, 3).orderBy("rank").collect()]
    assert first == ["2025-10-02", "2025-07-07", "2025-03-31"]
    assert timeline.page_dates(dates, 5, 3).count() == 0
    assert {r.label for r in dates.collect()} >= {"Oct 02, 2025", "Jan 06, 2025"}


def test_folder_with_mixed_layouts(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    with open(os.path.join(folder, "full.csv"), "w") as f:
        f.write(EDGE_CSV)
    # made-up export with reordered columns, no notes column and a note-free layout
    with open(os.path.join(folder, "Dec 3, 2025.csv"), "w") as f:
        f.write("reps,weight_lbs,set_type,set_index,exercise_title,end_time,start_time,title\n"
                '8,60,normal,0,Pull Up,"8 Jul 2025, 08:05","8 Jul 2025, 07:05",Pull\n'
                '6,65,normal,1,Pull Up,"8 Jul 2025, 08:05","8 Jul 2025, 07:05",Pull\n')
    lines = csv_exports.read_export_folder(spark, folder, athlete_id=3)
    assert lines.count() == 13
    short = lines.where(F.col("title") == "Pull").orderBy("line_no").collect()
    assert [(r.line_no, r.weight_lbs, r.reps, r.exercise_notes) for r in short] == [(1, 60.0, 8, None), (2, 65.0, 6, None)]
    r = one(summary.overall_totals(prepare.prepare_sets(lines, RULES)))
    assert r.total_sets == 13 and r.total_volume == 6985.0 + 60 * 8 + 65 * 6


def test_weekly_streaks(sets, spark):
    runs = timeline.weekly_streaks(sets).collect()
    assert sorted(str(r.streak_start) for r in runs) == ["2024-12-16", "2025-01-06", "2025-03-31", "2025-07-07", "2025-09-29"]
    assert all(r.weeks == 1 and r.is_longest for r in runs)
    two_weeks = spark.createDataFrame([(1, "2025-01-06"), (1, "2025-01-15"), (1, "2025-02-03")], "athlete_id long, date string")
    got = {str(r.streak_start): (r.weeks, r.is_longest) for r in timeline.weekly_streaks(two_weeks.withColumn("date", F.to_date("date"))).collect()}
    assert got == {"2025-01-06": (2, True), "2025-02-03": (1, False)}


def test_folders_of_several_athletes_with_different_headers(spark):
    # Made-up exports: reversed columns, a missing and an unknown column, a header alone.
    files = {
        "athlete_id=1/Export, 1+1.csv": 'title,start_time,weight_lbs,exercise_notes\n" Push ","7 Jul 2025, 07:05",100.5,"a ""b"",\nc"\nPull,,,\n',
        "athlete_id=2/b.csv": "weight_lbs,mood,title\n50,good,Legs\nNA,bad,title\n",
        "athlete_id=2/empty.csv": "title,weight_lbs\n",
    }
    root = tempfile.mkdtemp(prefix="folders-")
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    lines = csv_exports.with_provenance(csv_exports.read_export_folder(spark, root))
    got = {tuple(r) for r in lines.select("athlete_id", "file_source", "line_no", "title", "start_time", "weight_lbs", "exercise_notes").collect()}
    assert got == {
        (1, "Export, 1+1.csv", 1, " Push ", "7 Jul 2025, 07:05", 100.5, 'a "b",\nc'),
        (1, "Export, 1+1.csv", 2, "Pull", None, None, None),
        (2, "b.csv", 1, "Legs", None, 50.0, None),
        (2, "b.csv", 2, "title", None, None, None),
    }
