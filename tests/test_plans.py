"""Physical plans of the analyses: no Python evaluation, no Cartesian products, no
nested-loop joins, and no single-partition window except over calendar months."""

import contextlib
import io
import os

import pytest
from liftwise.plans import queries as Q
from liftwise.plans.inputs import Inputs

# Analyses whose plans legitimately hold a single-partition step: a global count or
# latest month used as a scalar, and a running count over the (calendar-bounded) month table.
SINGLE_PARTITION_OK = {"exercise_popularity", "platform_monthly_activity", "exercise_pairings", "athlete_retention", "month_completeness"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    text = plan_text(Q.strength_records(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(title), IsNotNull(exercise_title)]" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read and "exercise_notes" not in read and "rpe" not in read


def test_deduplication_reads_the_log_once(spark, data_dir):
    sets = Inputs(spark, os.path.join(data_dir, "sf0.01"), dedupe=True).sets
    assert plan_text(sets).count("Location:") == 2  # the log and the list of its files


def test_monthly_summary_reads_the_log_once(spark, data_dir):
    text = plan_text(Q.monthly_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Location:") == 1


def test_times_are_parsed_once(spark, data_dir):
    text = plan_text(Inputs(spark, os.path.join(data_dir, "sf0.001")).sets)
    assert not [line for line in text.splitlines() if line.startswith("Condition") and "timestamp(" in line]


def test_history_brings_sets_together_once_after_flagging(spark, data_dir):
    text = plan_text(Q.workout_history(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Arguments: hashpartitioning") == 3  # records, the sets that look them up, days
