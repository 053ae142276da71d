"""Whole-log summaries per athlete: totals, per-exercise and per-category statistics,
shares, rankings and top-k lists.

Every grouping includes `athlete_id`, so one job serves any number of logs. Top-k lists
are `row_number` windows followed by a rank filter, which Spark turns into a partial
per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators.prepare import category_of, load_category_rules, rule_of

K = "athlete_id"


def stats_aggs() -> list[Column]:
    """sets, avg/max weight, avg/max reps and total volume over the group's rows."""
    return [
        F.count(F.lit(1)).alias("sets"),
        F.avg("weight_lbs").alias("avg_weight"),
        F.max("weight_lbs").alias("max_weight"),
        F.avg("reps").alias("avg_reps"),
        F.max("reps").alias("max_reps"),
        F.sum("volume").alias("total_volume"),
    ]


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows within `partition` by `order` (1-based) and keep ranks <= n."""
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def overall_totals(sets: DataFrame) -> DataFrame:
    """Distinct exercises, sets and volume per athlete over the whole log."""
    return sets.groupBy(K).agg(
        F.count_distinct("exercise_title").alias("total_exercises"),
        F.count(F.lit(1)).alias("total_sets"),
        F.sum("volume").alias("total_volume"),
    )


def exercise_stats(sets: DataFrame) -> DataFrame:
    """Per athlete and exercise: sets, mean and top weight and reps, total and mean volume."""
    return sets.groupBy(K, "exercise_title").agg(*stats_aggs(), F.avg("volume").alias("avg_volume"))


def category_stats(sets: DataFrame) -> DataFrame:
    """Per athlete and muscle group: sets, mean and top weight and reps, total and mean volume."""
    return sets.groupBy(K, "category").agg(*stats_aggs(), F.avg("volume").alias("avg_volume"))


def category_share(sets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each category's volume and its percentage of the total of its athlete (and `by`
    keys); null when that total is 0."""
    per = sets.groupBy(K, *by, "category").agg(F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy(K, *by))
    return per.withColumn("percentage", C.safe_div(F.col("volume"), total) * 100.0)


def category_ranking(sets: DataFrame) -> DataFrame:
    """Muscle groups ranked per athlete by sets, volume, mean weight and mean reps."""
    stats = category_stats(sets)
    metrics = ["sets", "total_volume", "avg_weight", "avg_reps"]
    long = stats.select(
        K,
        "category",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    ).select(K, "m.metric", "category", "m.value")
    ranked = top_n(long, [K, "metric"], [F.desc("value"), F.asc("category")], None)
    return ranked.select(K, "metric", F.col("rank").cast("int"), "category", "value")


def exercise_volume(sets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return sets.groupBy(K, *by, "exercise_title").agg(F.sum("volume").alias("volume"))


def top_exercises_by_volume(sets: DataFrame, n: int = config.TOP_VOLUME_N) -> DataFrame:
    """Each athlete's ten exercises with the most volume."""
    ranked = top_n(exercise_volume(sets), [K], [F.desc("volume"), F.asc("exercise_title")], n)
    return ranked.select(K, F.col("rank").cast("int"), "exercise_title", "volume")


def top_exercises_by_frequency(sets: DataFrame, n: int = config.TOP_FREQUENCY_N) -> DataFrame:
    """Each athlete's ten exercises with the most sets."""
    counts = sets.groupBy(K, "exercise_title").agg(F.count(F.lit(1)).alias("sets"))
    ranked = top_n(counts, [K], [F.desc("sets"), F.asc("exercise_title")], n)
    return ranked.select(K, F.col("rank").cast("int"), "exercise_title", "sets")


def top_exercises_per_category(sets: DataFrame, n: int = config.TOP_PER_CATEGORY_N) -> DataFrame:
    """Each athlete's ten highest-volume exercises per muscle group, with statistics."""
    stats = sets.groupBy(K, "category", "exercise_title").agg(*stats_aggs())
    ranked = top_n(stats, [K, "category"], [F.desc("total_volume"), F.asc("exercise_title")], n)
    return ranked.select(
        K, "category", F.col("rank").cast("int"), "exercise_title", "sets", "avg_weight", "max_weight",
        "avg_reps", "max_reps", "total_volume",
    )


def exercises_in_category(sets: DataFrame, category: str, n: int = config.TOP_PER_CATEGORY_N) -> DataFrame:
    """Top exercises of one category; an unknown category name is an error."""
    if category not in config.CATEGORIES:
        raise ValueError(f"unknown category {category!r}; expected one of {', '.join(config.CATEGORIES)}")
    return top_exercises_per_category(sets.where(F.col("category") == category), n)


def daily_set_counts(sets: DataFrame) -> DataFrame:
    """Sets logged per athlete and training day."""
    return sets.groupBy(K, "date").agg(F.count(F.lit(1)).alias("sets"))


def daily_volume(sets: DataFrame) -> DataFrame:
    """Volume per athlete and training day."""
    return sets.groupBy(K, "date").agg(F.sum("volume").alias("volume"))


def distinct_titles(set_log: DataFrame) -> DataFrame:
    return set_log.select("exercise_title").where(F.col("exercise_title").isNotNull()).distinct()


def category_assignment(set_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Category and rule of every distinct exercise name, valid lines or not."""
    rule_list = load_category_rules(rules)
    t = F.col("exercise_title")
    return distinct_titles(set_log).select(
        "exercise_title", category_of(t, rule_list).alias("category"), rule_of(t, rule_list).alias("rule_id")
    )


def exercise_slugs(set_log: DataFrame) -> DataFrame:
    """File-safe slug per distinct exercise name and how many names share it."""
    slugs = distinct_titles(set_log).withColumn("slug", C.slug(F.col("exercise_title")))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("slug"))
    return slugs.select("exercise_title", "slug", sharing.alias("titles_sharing_slug"))


def exercise_popularity(sets: DataFrame) -> DataFrame:
    """Across athletes: how many athletes do each exercise, its sets, volume and share
    of active athletes (the total is a scalar subquery, not a join)."""
    active = sets.select(F.count_distinct(K)).scalar()
    per = sets.groupBy("exercise_title").agg(
        F.count_distinct(K).alias("athletes"),
        F.count(F.lit(1)).alias("sets"),
        F.sum("volume").alias("volume"),
    )
    return per.withColumn("athlete_share", F.col("athletes") / active * 100.0)


def set_position_matrix(sets: DataFrame) -> DataFrame:
    """Mean weight by exercise and set position over each athlete's full grid; cells
    without rows are 0. The grid is an equi-join on athlete of its exercises and its
    set positions, so its size is exactly the output size."""
    cells = sets.where(F.col("set_index").isNotNull()).groupBy(K, "exercise_title", "set_index").agg(
        F.avg("weight_lbs").alias("avg_weight")
    )
    exercises = sets.select(K, "exercise_title").distinct()
    positions = sets.where(F.col("set_index").isNotNull()).select(K, "set_index").distinct()
    grid = exercises.join(positions, K)
    return grid.join(cells, [K, "exercise_title", "set_index"], "left").select(
        K, "exercise_title", "set_index", F.coalesce("avg_weight", F.lit(0.0)).alias("avg_weight")
    )
