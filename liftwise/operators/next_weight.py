"""Suggest the weight for an athlete's next day with an exercise, learned from all athletes.

A day's weight is the heaviest working set. What the model sees of an athlete's earlier days is
relative to the latest of them, so one model serves light and heavy lifts. It predicts the next
day's relative weight by a regression that typing errors hardly move, all in Spark ML.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.operators.summary import K

KEY = (K, "exercise_title")
FEATURES = ("step_1", "step_2", "mean_3", "mean_10", "peak", "days", "gap")


def day_weights(sets: DataFrame) -> DataFrame:
    """Heaviest working set per athlete, exercise and date."""
    working = sets.where("set_type = 'normal' and weight_lbs > 0")
    return working.groupBy(*KEY, "date").agg(F.max("weight_lbs").alias("weight"))


def with_history(days: DataFrame) -> DataFrame:
    """Each day with features of it and the days before, and the following day's weight.

    Windows run over one athlete's days with one exercise, which the calendar bounds."""
    order = Window.partitionBy(*KEY).orderBy("date")
    log = F.log("weight")
    back = lambda n: F.coalesce(F.lag(log, n).over(order), F.first(log).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    mean = lambda n: F.avg(log).over(order.rowsBetween(1 - n, 0))
    return days.select(
        *KEY, "date", "weight",
        F.lag("weight").over(order).alias("previous_weight"),
        F.lead("weight").over(order).alias("following_weight"),
        F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("date"))).alias("from_last"),
        (log - back(1)).alias("step_1"),
        (back(1) - back(2)).alias("step_2"),
        (mean(3) - log).alias("mean_3"),
        (mean(10) - log).alias("mean_10"),
        (F.max(log).over(order.rowsBetween(-9, 0)) - log).alias("peak"),
        F.log(F.row_number().over(order).cast("double")).alias("days"),
        F.log1p(F.coalesce(F.datediff("date", F.lag("date").over(order)), F.lit(0)).cast("double")).alias("gap"),
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit on days whose following day is known; None without any."""
    rows = examples.where("following_weight is not null").withColumn("label", F.log("following_weight") - F.log("weight"))
    if not rows.limit(1).count():
        return None
    regression = LinearRegression(loss="huber", epsilon=1.05, regParam=1e-4, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(rows)


def predict(model: PipelineModel | None, days: DataFrame, name: str) -> DataFrame:
    """The days with the predicted weight of the day after as `name`; without a model, the day's own."""
    if model is None:
        return days.withColumn(name, F.col("weight"))
    kept = [c for c in days.columns]
    return model.transform(days).select(*kept, (F.col("weight") * F.exp("prediction")).alias(name))


def next_weight_model(sets: DataFrame, out_dir: str) -> DataFrame:
    """Latest, tested and suggested next weight per athlete and exercise.

    `test_weight` predicts each latest day by a model that saw no latest day of anyone;
    `next_weight` comes from the model of all days, which is stored below `out_dir` for reuse. The
    history is written there too, as both models and all predictions read it."""
    with_history(day_weights(sets)).write.parquet(os.path.join(out_dir, "history"))
    history = sets.sparkSession.read.parquet(os.path.join(out_dir, "history"))
    tested, final = fit(history.where("from_last > 2")), fit(history)
    if final is not None:
        final.write().save(os.path.join(out_dir, "model"))
    tests = predict(tested, history.where("from_last = 2"), "test_weight").select(*KEY, "test_weight")
    latest = predict(final, history.where("from_last = 1"), "next_weight")
    return latest.join(tests, list(KEY), "left").select(*KEY, F.col("weight").alias("latest_weight"), "previous_weight", "test_weight", "next_weight")
