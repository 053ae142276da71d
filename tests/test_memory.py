"""Analyses of single lines keep little in memory: they sort and group far fewer rows than
the log has. The lines are made up for the tests."""

import re

import pytest

from liftwise.operators import corrections, merge, prepare, quality, strength, timeline
from liftwise.sources.tables import EXPORT_FILES_SCHEMA, SET_LOG_SCHEMA


def log(spark, lines):
    """Lines of (file_id, line_no, exercise_title); the second file's times can't be read."""
    row = {f.name: None for f in SET_LOG_SCHEMA.fields}
    time = {1: "7 Jul 2025, 07:05", 2: "soon"}
    rows = [row | {"athlete_id": 1, "file_id": f, "line_no": n, "title": "Push", "exercise_title": e, "start_time": time.get(f, time[1]), "end_time": time[1]} for f, n, e in lines]
    return spark.createDataFrame([tuple(r.values()) for r in rows], SET_LOG_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def lines(spark):
    return log(spark, [(1, 200, "Squat"), (1, 200, "Squat"), (1, 201, "squat"), *[(2, n, "Squat") for n in range(-3, 130)], (3, 63, None)])


def test_quality_report_groups_no_single_lines(spark, lines):
    files = spark.createDataFrame([(n, 1, f"{n}.csv", None, None, 1) for n in (1, 2, 3, 4)], EXPORT_FILES_SCHEMA)
    got = quality.export_quality_report(lines, files)
    assert [(r.lines, r.invalid_lines, r.repeated_lines, r.sessions, r.status) for r in got.orderBy("file_id").collect()] == [
        (3, 0, 1, 1, "has_errors"), (133, 133, 0, 0, "invalid"), (1, 1, 0, 0, "invalid"), (0, 0, 0, 0, "empty")]
    assert not re.search(r"Aggregate \[[^\]]*line_no#\d+L[,\]]", plan(got))


def test_unified_names_group_no_single_lines(lines):
    got = corrections.unified_names(lines)
    assert sorted(map(tuple, got.collect())) == [("Squat", "Squat", 134, 2), ("squat", "Squat", 1, 2)]
    assert not re.search(r"Aggregate \[[^\]]*line_no#\d+L[,\]]", plan(got))


def test_record_flags_sort_no_sets(spark):
    sets = spark.createDataFrame([(1, "Squat", "normal", 100.0), (1, "Squat", "normal", 90.0), (1, "Squat", "warmup", 100.0)], "athlete_id long, exercise_title string, set_type string, weight_lbs double")
    got = strength.with_pr_flag(sets)
    assert sorted((r.weight_lbs, r.set_type, r.is_pr) for r in got.collect()) == [(90.0, "normal", False), (100.0, "normal", True), (100.0, "warmup", False)]
    assert "SortMergeJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "ShuffledHashJoin" in strength.with_pr_flag(sets)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_newest_files_take_one_sort(spark, lines):
    """Lines of file 1 come twice, and file 4 is a newer export of the same session."""
    files = spark.createDataFrame([(n, 1, f"{n}.csv", None, None, 1) for n in (1, 4)], EXPORT_FILES_SCHEMA)
    both = lines.unionByName(log(spark, [(4, 7, "Row"), (4, 7, "Row"), (4, 8, "Row"), (4, None, "Row"), (4, None, "Row")]))
    kept = merge.newest_file_lines(merge.with_file_rank(prepare.prepare_sets(both, []), files))
    assert sorted((r.file_id, r.line_no or 0) for r in kept.collect()) == [(4, 0), (4, 7), (4, 8)]
    assert plan(kept).count("Window [") == 1 and "Aggregate" not in plan(kept)


def test_preparation_reads_each_text_once(lines):
    rules = [(n, f"group {n}", f"word {n}") for n in range(9)]
    text = plan(prepare.prepare_sets(lines, rules))
    assert text.count("gettimestamp(") == 2 and text.count("lower(") == 1


@pytest.mark.parametrize("analysis", [timeline.bucket_totals, timeline.time_analysis, timeline.top_exercises_per_bucket])
def test_sets_are_summed_before_they_enter_their_buckets(lines, analysis):
    text = plan(analysis(prepare.prepare_sets(lines, []))).split("Generate explode(")
    assert len(text) > 1 and all("Aggregate [" in below for below in text[1:])
