"""Approximate views stay within 5% of the exact values they estimate."""

import math
import os

import pytest
from pyspark.sql import functions as F

from liftwise.plans import queries as Q
from liftwise.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_distinct_estimates(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    est = {r.month: r for r in Q.monthly_active_athletes_approx(spark, base).collect()}
    sets = Inputs(spark, base).sets
    exact = sets.groupBy("month").agg(
        F.count_distinct("athlete_id").alias("a"), F.count_distinct("exercise_title").alias("e"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert set(est) == {r.month for r in exact}
    for r in exact:
        e = est[r.month]
        assert abs(e.active_athletes_est - r.a) <= 0.05 * r.a
        assert abs(e.exercises_est - r.e) <= 0.05 * r.e
        assert e.sets == r.n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strength_percentiles(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {r.lift: r for r in Q.lift_strength_percentiles(spark, base).collect()}
    values = {}
    for r in Q.personal_records(spark, base).where("estimated_1rm > 0").collect():
        values.setdefault(r.lift, []).append(r.estimated_1rm)
    assert set(got) == set(values)
    for lift, vals in values.items():
        vals.sort()
        g = got[lift]
        assert g.athletes == len(vals)
        for q, col in ((0.10, "p10"), (0.25, "p25"), (0.50, "p50"), (0.75, "p75"), (0.90, "p90")):
            exact = vals[max(1, math.ceil(q * len(vals))) - 1]
            assert abs(g[col] - exact) <= 0.05 * abs(exact), (lift, col)
