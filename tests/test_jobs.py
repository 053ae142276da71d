"""Whole jobs: written outputs read back equal the datasets they publish, and the
session merge does not depend on arrival order or on repeated merges."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from liftwise.operators import  strength, summary
from liftwise.operators.merge import merge_exports
from liftwise.plans import store
from liftwise.plans.inputs import Inputs
from liftwise.sources.versioned import VersionedTables
from liftwise.streaming import ingest


@pytest.fixture(scope="module")
def inp(spark, data_dir):
    return Inputs(spark, os.path.join(data_dir, "sf0.01"))


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="job-"), name)


def test_merge_of_lines_without_a_valid_one(spark, inp):
    table = VersionedTables(spark, fresh("invalid"))
    broken = inp.set_log.limit(3).withColumn("start_time", F.lit("no time"))  # made up
    assert merge_exports(table, broken, inp.export_files, inp.rules).count() == 0
    assert table.read("quarantine").count() > 0
    assert merge_exports(table, inp.set_log.limit(0), inp.export_files, inp.rules).count() == 0


def test_half_finished_commits_are_not_read(spark):
    table = VersionedTables(spark, root := fresh("half"))
    one = spark.createDataFrame([(1, "a"), (2, "b")], "athlete_id long, v string")
    table.commit(one, {"t": one})
    one.where("athlete_id = 1").withColumn("_commit", F.lit("00000002-x")).write.parquet(os.path.join(root, "00000002-x", "tables", "t"))
    assert table.read("t").count() == 2
    table.commit(one.where("athlete_id = 1"), {"t": one.limit(0)})
    assert [tuple(r) for r in table.read("t").collect()] == [(2, "b")]


def test_analyses_of_one_year_skip_the_other_years_folders(spark, inp):
    root = fresh("pruned")
    store.publish_from_store(inp, root, {"overall_totals": summary.overall_totals})
    records = strength.strength_records(store.stored_sets(inp, root))
    scan = records._jdf.queryExecution().executedPlan().toString()
    assert "year" in scan.split("PartitionFilters:")[1].split("]")[0]


def test_interrupted_stream_batches_count_once(spark):
    out = fresh("batches")
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    rows.write.parquet(os.path.join(out, "rows", "batch_id=0", "attempt=attempt-0"))  # stopped before its commit
    ingest.write_batch(rows, out, 0)
    ingest.write_batch(rows, out, 0)
    ingest.write_batch(rows, out, 1)
    assert sorted((r["batch_id"], r["v"]) for r in ingest.read_batches(spark, out).collect()) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_new_records_go_on_from_earlier_bests(spark):
    """Made-up weights in order of arrival; the second exercise has no earlier best."""
    lines = [(1, "A", 1, n, w) for n, w in enumerate([90.0, 110.0, 110.0, 105.0, 120.0])] + [(1, "B", 1, n, w) for n, w in enumerate([50.0, 40.0, 60.0], 5)]
    rows = spark.createDataFrame(lines, "athlete_id long, exercise_title string, file_id long, line_no long, weight_lbs double").withColumn("landed_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    bests = spark.createDataFrame([(1, "A", 100.0)], "athlete_id long, exercise_title string, best double")
    found = sorted((r["line_no"], r["weight_lbs"], r["previous_best"]) for r in ingest.new_records(rows, bests).collect())
    assert found == [(1, 110.0, 100.0), (4, 120.0, 110.0), (5, 50.0, None), (7, 60.0, 50.0)]
