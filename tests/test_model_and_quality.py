"""The category model on the labelled names; overlap groups on a small made-up graph."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from liftwise.operators import components, model, next_weight, prepare
from liftwise.plans.inputs import Inputs
from liftwise.sources import tables


def test_model_fits_labels_and_is_spelling_invariant(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = tables.read_exercise_labels(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    variants = labels.select("exercise_title").unionByName(
        labels.select(F.concat(F.lit("  "), F.upper("exercise_title"), F.lit(" ")).alias("exercise_title"))
    )
    pred = model.exercise_category_model(variants, labels, path)
    truth = {r.exercise_title: r.muscle_group for r in labels.collect()}
    got = {r.exercise_title: r.muscle_group for r in pred.collect()}
    acc = sum(1 for t, g in truth.items() if got.get(t) == g) / len(truth)
    assert acc >= 0.9
    for t in truth:
        assert got["  " + t.upper() + " "] == got[t]
    assert all(0.0 <= r.confidence <= 1.0 for r in pred.collect())


def test_connected_components_follow_chains(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node long")
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (6, 5)], "src long, dst long")
    comp = {r.node: r.label for r in components.connected_components(nodes, edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}


def test_components_of_long_chains(spark):
    order = [(i * 37) % 151 for i in range(151)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    assert components.connected_components(spark.range(151).withColumnRenamed("id", "node"), edges).where("label != 0").count() == 0


def test_white_space_of_any_kind_is_collapsed(spark):
    df = spark.createDataFrame([("\tPlank",), ("plank\u00a0",), (" PLANK \n",)], "t string")
    assert {r[0] for r in df.select(model.normalise(F.col("t"))).collect()} == {"plank"}


def test_any_number_of_category_rules(spark):
    rules = spark.range(2001).selectExpr("id as rule_id", "'Core' as category", "concat('k', id) as keyword")
    assert len(prepare.load_category_rules(rules)) == 2001


def test_next_weights_beat_the_previous_weight(spark, data_dir):
    inp = Inputs(spark, os.path.join(data_dir, "sf0.01"), dedupe=True)
    out = os.path.join(tempfile.mkdtemp(prefix="next-"), "run")
    rows = next_weight.next_weight_model(inp.sets, out).collect()
    tested = [r for r in rows if r.test_weight is not None]
    error = lambda c: sum(abs(r[c] - r.latest_weight) / r.latest_weight for r in tested) / len(tested)
    assert len(tested) > 500 and error("test_weight") < error("previous_weight")
    assert all(r.next_weight > 0 for r in rows)
    again = next_weight.predict(PipelineModel.load(os.path.join(out, "model")), spark.read.parquet(os.path.join(out, "history")).where("from_last = 1"), "next_weight")
    key = lambda r: (r.athlete_id, r.exercise_title)
    assert {key(r): r.next_weight for r in again.collect()} == pytest.approx({key(r): r.next_weight for r in rows})


def test_next_weights_without_any_second_day(spark):
    # Made-up log: one working set alone.
    sets = spark.createDataFrame([(1, "Squat", "normal", 100.0, "2025-01-01")], "athlete_id long, exercise_title string, set_type string, weight_lbs double, day string")
    sets = sets.withColumn("date", F.to_date("day"))
    out = os.path.join(tempfile.mkdtemp(prefix="next-"), "run")
    assert [tuple(r) for r in next_weight.next_weight_model(sets, out).collect()] == [(1, "Squat", 100.0, None, None, 100.0)]
