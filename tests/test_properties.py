"""Properties that hold for any log: shares add up, grains agree, turnover partitions
the exercises, and results do not depend on partitioning or on other athletes."""

import os

import pytest
from pyspark.sql import functions as F

from liftwise.operators import balance, prepare, summary, timeline
from liftwise.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    set_log = tables.read_set_log(spark, folder)
    rules = prepare.load_category_rules(tables.read_category_rules(spark, folder))
    return set_log, rules


def rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_category_shares_add_to_100(inputs):
    set_log, rules = inputs
    shares = summary.category_share(prepare.prepare_sets(set_log, rules))
    for r in shares.groupBy("athlete_id").agg(F.sum("percentage").alias("p")).collect():
        assert r.p == pytest.approx(100.0)


def test_months_add_up_to_years(inputs):
    set_log, rules = inputs
    bt = timeline.bucket_totals(prepare.prepare_sets(set_log, rules))
    months = bt.where("grain = 'month'").groupBy("athlete_id", F.substring("bucket", 1, 4).alias("y")).agg(
        F.sum("volume").alias("v"), F.sum("sets").alias("s")
    )
    years = bt.where("grain = 'year'").select("athlete_id", F.col("bucket").alias("y"), F.col("volume").alias("v"), F.col("sets").alias("s"))
    assert rows(months) == rows(years)


def test_turnover_partitions_the_year(inputs):
    set_log, rules = inputs
    sets = prepare.prepare_sets(set_log, rules)
    t = balance.exercise_turnover(sets)
    assert t.groupBy("athlete_id", "exercise_title").count().where("count > 1").count() == 0
    in_year = sets.where("year = 2025").select("athlete_id", "exercise_title").distinct()
    assert in_year.count() == t.count()
    v = balance.exercise_variety(t).collect()
    assert all(r.q1 + r.new == r.later + r.dropped for r in v)


def test_partitioning_does_not_change_results(inputs):
    set_log, rules = inputs
    a = summary.exercise_stats(prepare.prepare_sets(set_log, rules))
    b = summary.exercise_stats(prepare.prepare_sets(set_log.repartition(13, "line_no"), rules))
    assert rows(a) == rows(b)


def test_other_athletes_do_not_change_an_athlete(inputs):
    set_log, rules = inputs
    first = set_log.select(F.min("athlete_id")).first()[0]
    alone = timeline.time_analysis(prepare.prepare_sets(set_log.where(F.col("athlete_id") == first), rules))
    full = timeline.time_analysis(prepare.prepare_sets(set_log, rules)).where(F.col("athlete_id") == first)
    assert rows(alone) == rows(full)


def test_row_ord_is_a_dense_position(inputs):
    set_log, rules = inputs
    ps = prepare.prepare_sets(set_log, rules, with_ord=True)
    g = ps.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n"), F.max("row_ord").alias("mx"), F.count_distinct("row_ord").alias("d"))
    assert all(r.n == r.mx == r.d for r in g.collect())
