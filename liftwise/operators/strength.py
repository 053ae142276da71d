"""Strength analyses: lift families, records, one-rep-max series and their changes.

Three lift definitions coexist on purpose: the big three with exclusions (dashboard),
seven name families without exclusions (annual report) and four exact barbell titles
(records and goals). Arg-max ties break on file order, (file_id, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators.summary import K, top_n
from liftwise.operators.timeline import report_year


def is_normal() -> Column:
    return F.coalesce(F.col("set_type") == "normal", F.lit(False))


def working_sets(sets: DataFrame) -> DataFrame:
    """Normal sets that carry weight."""
    return sets.where(is_normal() & (F.col("weight_lbs") > 0))


def athlete_keys(sets: DataFrame, name: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Every athlete with rows, paired with each of `values` (no join: a generator)."""
    return sets.select(K).distinct().select(K, F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def big_three_sets(sets: DataFrame) -> DataFrame:
    """Rows of the bench press, squat and deadlift families, tagged with `lift`."""
    return sets.withColumn("lift", F.explode(C.big_three_tags(F.col("exercise_title"))))


def family_sets(sets: DataFrame, families: tuple[str, ...] = config.LIFT_FAMILIES) -> DataFrame:
    return sets.withColumn("lift", F.explode(C.family_tags(F.col("exercise_title"), families)))


def big_three_stats(sets: DataFrame) -> DataFrame:
    """Statistics of the bench press, squat and deadlift families, zeros for a lift never done."""
    stats = big_three_sets(sets).groupBy(K, "lift").agg(
        F.count(F.lit(1)).alias("sets"),
        F.avg("weight_lbs").alias("avg_weight"),
        F.max("weight_lbs").alias("max_weight"),
        F.avg("reps").alias("avg_reps"),
        F.max("reps").alias("max_reps"),
        F.sum("volume").alias("total_volume"),
    )
    keys = athlete_keys(sets, "lift", [name for name, _, _ in config.BIG_THREE])
    return keys.join(stats, [K, "lift"], "left").select(
        K, "lift",
        F.coalesce("sets", F.lit(0)).cast("bigint").alias("sets"),
        F.coalesce("avg_weight", F.lit(0.0)).alias("avg_weight"),
        F.coalesce("max_weight", F.lit(0.0)).alias("max_weight"),
        F.coalesce("avg_reps", F.lit(0.0)).alias("avg_reps"),
        F.coalesce("max_reps", F.lit(0)).alias("max_reps"),
        F.coalesce("total_volume", F.lit(0.0)).alias("total_volume"),
    )


def big_three_progress(sets: DataFrame) -> DataFrame:
    """Daily weight, reps and volume series of the bench press, squat and deadlift families."""
    return big_three_sets(sets).groupBy(K, "lift", "date").agg(
        F.avg("weight_lbs").alias("avg_weight"),
        F.max("weight_lbs").alias("max_weight"),
        F.avg("reps").alias("avg_reps"),
        F.max("reps").alias("max_reps"),
        F.sum("volume").alias("volume"),
    )


def lift_trend(progress: DataFrame, half_width: int = config.TREND_HALF_WIDTH, band: float = config.TREND_BAND) -> DataFrame:
    """Centred moving mean of the daily maximum over up to 2*half_width+1 rows."""
    w = Window.partitionBy(K, "lift").orderBy("date").rowsBetween(-half_width, half_width)
    return progress.select(
        K, "lift", "date", "max_weight", F.avg("max_weight").over(w).alias("trend"),
        (F.col("max_weight") * band).alias("band_low"),
    )


def lift_peak(progress: DataFrame) -> DataFrame:
    """The earliest day on which each lift reached its highest daily maximum."""
    first = top_n(progress, [K, "lift"], [F.desc("max_weight"), F.asc("date")], 1)
    return first.select(K, "lift", "date", "max_weight")


def main_lift_rows(sets: DataFrame, lifts: tuple[str, ...] = config.MAIN_LIFTS) -> DataFrame:
    """Rows of the main lifts (exact titles) restricted, per athlete and lift, to the
    normal sets, or to all sets when the lift has no normal set."""
    rows = sets.where(F.col("exercise_title").isin(*lifts)).withColumn("lift", F.col("exercise_title"))
    has_normal = rows.groupBy(K, "lift").agg(F.max(is_normal().cast("int")).alias("_has_normal"))
    return rows.join(has_normal, [K, "lift"]).where(is_normal() | (F.col("_has_normal") == 0)).drop("_has_normal")


def personal_records(sets: DataFrame, lifts: tuple[str, ...] = config.MAIN_LIFTS) -> DataFrame:
    """Per athlete and main lift: heaviest weight, best 1RM and the set behind it.

    Normal-set and all-set aggregates are computed in one pass and the right one is
    picked per group, so no window or join back to the rows is needed.
    """
    rows = sets.where(F.col("exercise_title").isin(*lifts))
    normal = is_normal()
    best = F.struct("weight_lbs", "reps", "date")
    order = F.struct(F.col("estimated_1rm"), (-F.col("file_id")).alias("f"), (-F.col("line_no")).alias("l"))
    agg = rows.groupBy(K, F.col("exercise_title").alias("lift")).agg(
        F.count_if(normal).alias("n_normal"),
        F.max(F.when(normal, F.col("weight_lbs"))).alias("w_normal"),
        F.max(F.when(normal, F.col("estimated_1rm"))).alias("e_normal"),
        F.max_by(best, F.when(normal, order)).alias("b_normal"),
        F.count(F.lit(1)).alias("n_all"),
        F.max("weight_lbs").alias("w_all"),
        F.max("estimated_1rm").alias("e_all"),
        F.max_by(best, order).alias("b_all"),
    )
    use_normal = F.col("n_normal") > 0

    def pick(a: str, b: str) -> Column:
        return F.when(use_normal, F.col(a)).otherwise(F.col(b))

    picked = agg.select(
        K, "lift",
        pick("w_normal", "w_all").alias("current_max_weight"),
        pick("e_normal", "e_all").alias("estimated_1rm"),
        pick("n_normal", "n_all").alias("total_sets"),
        pick("b_normal", "b_all").alias("best"),
    )
    keys = athlete_keys(sets, "lift", lifts)
    return keys.join(picked, [K, "lift"], "left").select(
        K, "lift",
        F.coalesce("current_max_weight", F.lit(0.0)).alias("current_max_weight"),
        F.coalesce("estimated_1rm", F.lit(0.0)).alias("estimated_1rm"),
        F.coalesce("total_sets", F.lit(0)).cast("bigint").alias("total_sets"),
        F.col("best.weight_lbs").alias("best_weight"),
        F.col("best.reps").alias("best_reps"),
        F.col("best.date").alias("best_date"),
    )


def training_zones(records: DataFrame, zones: tuple = config.TRAINING_ZONES) -> DataFrame:
    """Load ranges per zone as fractions of each lift's 1RM, whole pounds, halves to even."""
    zone_rows = F.array(
        *[
            F.struct(F.lit(z).alias("zone"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(r).alias("reps"),
                     F.lit(s).alias("sets"), F.lit(rest).alias("rest"))
            for z, lo, hi, r, s, rest in zones
        ]
    )
    e = F.col("estimated_1rm")
    return (
        records.where(F.col("total_sets") > 0)
        .select(K, "lift", e, F.inline(zone_rows))
        .select(
            K, "lift", "zone",
            F.bround(e * F.col("lo"), 0).cast("bigint").alias("low"),
            F.bround(e * F.col("hi"), 0).cast("bigint").alias("high"),
            "reps", "sets", "rest",
        )
    )


def recent_best(rows: DataFrame, n: int = config.RECENT_SETS, recency: str = "time") -> DataFrame:
    """Highest 1RM among each lift's last `n` rows: by (start_time, file order), or by
    file order alone with `recency="file"` (the last rows as exported; exports list the
    newest session first, so these are the oldest sets)."""
    if recency == "time":
        order = [F.desc("start_time"), F.desc("file_id"), F.desc("line_no")]
    elif recency == "file":
        order = [F.desc("file_id"), F.desc("line_no")]
    else:
        raise ValueError("recency must be 'time' or 'file'")
    latest = top_n(rows, [K, "lift"], order, n, rank_col="_recent")
    return latest.groupBy(K, "lift").agg(F.max("estimated_1rm").alias("current_1rm"))


def goal_baseline(rows: DataFrame, start: str = config.GOAL_WINDOW_START, end: str = config.GOAL_WINDOW_END,
                  anchor: str = config.GOAL_ANCHOR) -> DataFrame:
    d = F.col("date")
    e = F.col("estimated_1rm")
    return rows.groupBy(K, "lift").agg(
        F.coalesce(
            F.max(F.when(d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))), e)),
            F.max(F.when(d >= F.to_date(F.lit(anchor)), e)),
            F.max(e),
        ).alias("baseline_1rm")
    )


def goal_status(progress: Column) -> Column:
    return C.first_true([(progress >= t, F.lit(s)) for t, s in config.GOAL_STATUSES], F.lit("building_foundation"))


def goal_clock(as_of: str = config.GOAL_AS_OF) -> tuple[Column, Column]:
    """Whole days left until 31 December 00:00, and elapsed whole days / 365 * 100."""
    now = F.to_timestamp_ntz(F.lit(as_of))
    year_end = F.make_timestamp_ntz(F.year(now), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    days_remaining = F.floor(F.timestamp_diff("SECOND", now, year_end) / F.lit(86400.0)).cast("int")
    year_progress = (F.dayofyear(now) - 1) / F.lit(365.0) * 100.0
    return days_remaining, year_progress


def goal_progress(sets: DataFrame, factor: float = config.GOAL_FACTOR, as_of: str = config.GOAL_AS_OF,
                  lifts: tuple[str, ...] = config.MAIN_LIFTS, recency: str = "time") -> DataFrame:
    """Progress of each main lift toward a 20 percent 1RM gain over its baseline, with the year clock."""
    rows = main_lift_rows(sets, lifts)
    g = goal_baseline(rows).join(recent_best(rows, recency=recency), [K, "lift"])
    base, cur = F.col("baseline_1rm"), F.col("current_1rm")
    goal = base * factor
    raw = (cur - base) / (goal - base) * 100.0
    progress = F.when(goal <= base, F.lit(100.0)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    g = g.select(
        K, "lift", base, cur, goal.alias("goal_1rm"), progress.alias("progress_percentage"),
        F.greatest(F.lit(0.0), goal - cur).alias("remaining_lbs"),
    ).withColumn("status", goal_status(F.col("progress_percentage")))
    days_remaining, year_progress = goal_clock(as_of)
    keys = athlete_keys(sets, "lift", lifts)
    return keys.join(g, [K, "lift"], "left").select(
        K, "lift",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("baseline_1rm", "current_1rm", "goal_1rm", "progress_percentage", "remaining_lbs")],
        F.coalesce("status", F.lit("no_data")).alias("status"),
        days_remaining.alias("days_remaining"),
        year_progress.alias("year_progress"),
    )


def lift_monthly_max(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Report-year monthly top weight and 1RM of seven lift families over working sets."""
    rows = family_sets(working_sets(report_year(sets, year)))
    return rows.groupBy(K, "lift", "month").agg(
        F.max("weight_lbs").alias("max_weight"), F.max("estimated_1rm").alias("max_1rm")
    )


def lift_gain(monthly: DataFrame) -> DataFrame:
    """Change in 1RM from the first to the last month of the report year per lift family."""
    g = monthly.groupBy(K, "lift").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min_by("max_1rm", "month").alias("first_1rm"),
        F.max_by("max_1rm", "month").alias("last_1rm"),
    )
    gain = F.col("last_1rm") - F.col("first_1rm")
    return g.select(
        K, "lift", "first_month", "last_month", "first_1rm", "last_1rm", gain.alias("gain"),
        C.pct_change(F.col("last_1rm"), F.col("first_1rm")).alias("gain_pct"),
    )


def quarter_1rm_change(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Report-year quarterly best 1RM of bench press, squat and deadlift, with the change."""
    rows = family_sets(working_sets(report_year(sets, year)), config.QUARTER_LIFTS)
    q = rows.groupBy(K, "lift", "quarter").agg(F.max("estimated_1rm").alias("max_1rm"))
    prev = F.lag("max_1rm").over(Window.partitionBy(K, "lift").orderBy("quarter"))
    q = q.withColumn("_prev", prev)
    change = F.col("max_1rm") - F.col("_prev")
    return q.select(
        K, "lift", "quarter", "max_1rm", change.alias("change"),
        F.when(F.col("_prev").isNotNull(), C.ratio(change, F.col("_prev")) * 100.0).alias("change_pct"),
    )


def lift_regression(sets: DataFrame, prev_q: str = "Q3", cur_q: str = "Q4", year: int = config.REPORT_YEAR) -> DataFrame:
    """Third-to-fourth-quarter verdict per big-three lift in the report year."""
    both = (
        report_year(sets, year)
        .where(F.col("quarter").isin(prev_q, cur_q))
        .groupBy(K)
        .agg(F.count_distinct("quarter").alias("_q"))
        .where(F.col("_q") == 2)
        .select(K)
    )
    q = quarter_1rm_change(sets, year).where(F.col("quarter").isin(prev_q, cur_q))
    piv = q.groupBy(K, "lift").agg(
        F.max(F.when((F.col("quarter") == prev_q) & (F.col("max_1rm") != 0), F.col("max_1rm"))).alias("prev"),
        F.max(F.when((F.col("quarter") == cur_q) & (F.col("max_1rm") != 0), F.col("max_1rm"))).alias("cur"),
    )
    p, c = F.col("prev"), F.col("cur")
    change = c - p
    verdict = (
        F.when(p.isNotNull() & c.isNotNull(),
               F.when(change < 0, "regression").when(change == 0, "no_change").otherwise("gain"))
        .when(p.isNotNull(), "only_earlier")
        .when(c.isNotNull(), "only_later")
    )
    return (
        piv.join(both, K, "left_semi")
        .where(p.isNotNull() | c.isNotNull())
        .select(K, "lift", p, c, change.alias("change"), (change / p * 100.0).alias("change_pct"), verdict.alias("verdict"))
    )


def pr_comparison(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Best working-set weight and 1RM of each exercise in `Q1` against `Later`; only
    exercises with a positive 1RM in both periods."""
    rows = working_sets(report_year(sets, year))
    q1 = F.col("period") == config.PERIODS[0]
    later = F.col("period") == config.PERIODS[1]
    g = rows.groupBy(K, "exercise_title").agg(
        F.coalesce(F.max(F.when(q1, F.col("weight_lbs"))), F.lit(0.0)).alias("q1_max_weight"),
        F.coalesce(F.max(F.when(q1, F.col("estimated_1rm"))), F.lit(0.0)).alias("q1_max_1rm"),
        F.coalesce(F.max(F.when(later, F.col("weight_lbs"))), F.lit(0.0)).alias("later_max_weight"),
        F.coalesce(F.max(F.when(later, F.col("estimated_1rm"))), F.lit(0.0)).alias("later_max_1rm"),
    ).where((F.col("q1_max_1rm") > 0) & (F.col("later_max_1rm") > 0))
    gain = F.col("later_max_1rm") - F.col("q1_max_1rm")
    return g.select(
        "*",
        (F.col("later_max_weight") - F.col("q1_max_weight")).alias("weight_gain"),
        gain.alias("gain"),
        (gain / F.col("q1_max_1rm") * 100.0).alias("gain_pct"),
    )


def improvement_summary(comparison: DataFrame) -> DataFrame:
    """How many exercises improved or stagnated between periods, and the mean gain."""
    s = comparison.groupBy(K).agg(
        F.count_if(F.col("gain") > 0).alias("improved"),
        F.count_if(F.col("gain") <= 0).alias("stagnant"),
        F.avg("gain_pct").alias("avg_gain_pct"),
    )
    return s.select(
        K, "improved", "stagnant",
        (F.col("improved") / (F.col("improved") + F.col("stagnant")) * 100.0).alias("improved_pct"),
        "avg_gain_pct",
    )


def top_improvers(comparison: DataFrame, n: int = config.IMPROVERS_N) -> DataFrame:
    """Each athlete's ten exercises with the largest percentage 1RM gain between periods."""
    r = top_n(comparison, [K], [F.desc("gain_pct"), F.asc("exercise_title")], n)
    return r.select(K, F.col("rank").cast("int"), "exercise_title", "gain_pct", "gain")


def stagnant_exercises(comparison: DataFrame, n: int = config.STAGNANT_N) -> DataFrame:
    """The five mildest non-improving exercises per athlete between periods."""
    r = top_n(comparison.where(F.col("gain") <= 0), [K], [F.desc("gain_pct"), F.asc("exercise_title")], n)
    return r.select(K, F.col("rank").cast("int"), "exercise_title", "gain_pct")


def worst_regressions(comparison: DataFrame, n: int = config.REGRESSIONS_N) -> DataFrame:
    """Up to three lowest-ranked exercises per athlete, kept when they did not improve."""
    r = top_n(comparison, [K], [F.asc("gain_pct"), F.desc("exercise_title")], n, rank_col="rank_from_bottom")
    return r.where(F.col("gain") <= 0).select(K, F.col("rank_from_bottom").cast("int"), "exercise_title", "gain_pct")


def focus_areas(comparison: DataFrame, keep_n: int = config.KEEP_N) -> DataFrame:
    """Exercises to keep (top improvers) and to work on (worst regressions)."""
    keep = top_improvers(comparison, keep_n).select(
        K, F.lit("keep").alias("code"), F.col("rank").alias("position"), "exercise_title", "gain_pct"
    )
    improve = worst_regressions(comparison).select(
        K, F.lit("improve").alias("code"), F.col("rank_from_bottom").alias("position"), "exercise_title", "gain_pct"
    )
    return keep.unionByName(improve)


def exercise_records(sets: DataFrame) -> DataFrame:
    """Heaviest weight and most reps per athlete and exercise, taken independently."""
    return sets.groupBy(K, "exercise_title").agg(F.max("weight_lbs").alias("max_weight"), F.max("reps").alias("max_reps"))


def strength_records(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Report-year working-set records per exercise: top weight, best 1RM, volume and sets."""
    return working_sets(report_year(sets, year)).groupBy(K, "exercise_title").agg(
        F.max("weight_lbs").alias("max_weight"),
        F.max("estimated_1rm").alias("max_1rm"),
        F.sum("volume").alias("total_volume"),
        F.count("set_index").alias("total_sets"),
    )


def best_volume_day(sets: DataFrame) -> DataFrame:
    """Each exercise's highest-volume day per athlete."""
    daily = sets.groupBy(K, "exercise_title", "date").agg(F.sum("volume").alias("volume"))
    return top_n(daily, [K, "exercise_title"], [F.desc("volume"), F.asc("date")], 1).select(K, "exercise_title", "date", "volume")


def record_leaderboard(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Leaderboards of each athlete's exercises by weight, reps, best day and 1RM."""
    rec = exercise_records(sets)
    boards = [
        (rec.select(K, "exercise_title", F.col("max_weight").cast("double").alias("value")), "max_weight", 10),
        (rec.select(K, "exercise_title", F.col("max_reps").cast("double").alias("value")), "max_reps", 10),
        (best_volume_day(sets).select(K, "exercise_title", F.col("volume").alias("value")), "best_day_volume", 10),
        (strength_records(sets, year).select(K, "exercise_title", F.col("max_1rm").alias("value")), "max_1rm", 15),
    ]
    out = None
    for df, board, n in boards:
        r = top_n(df, [K], [F.desc("value"), F.asc("exercise_title")], n).select(
            K, F.lit(board).alias("board"), F.col("rank").cast("int"), "exercise_title", "value"
        )
        out = r if out is None else out.unionByName(r)
    return out


def exercise_progress(sets: DataFrame, n: int = config.PROGRESS_TOP_N) -> DataFrame:
    """Daily series of each athlete's `n` most frequent exercises."""
    counts = sets.groupBy(K, "exercise_title").agg(F.count(F.lit(1)).alias("sets"))
    top = top_n(counts, [K], [F.desc("sets"), F.asc("exercise_title")], n).select(K, "exercise_title")
    return sets.join(top, [K, "exercise_title"], "left_semi").groupBy(K, "exercise_title", "date").agg(
        F.max("weight_lbs").alias("max_weight"), F.avg("reps").alias("avg_reps"), F.sum("volume").alias("volume")
    )


def with_pr_flag(sets: DataFrame) -> DataFrame:
    """Add `pr_weight`, the exercise's all-time heaviest normal set, and `is_pr` for every set that
    ties it. The record per exercise is aggregated first and joined back, so a very common exercise
    is split across tasks by the join instead of buffered by a window. The records are few and are
    looked up by hash, so that the sets need no sorting."""
    pr = sets.groupBy(K, "exercise_title").agg(F.max(F.when(is_normal(), F.col("weight_lbs"))).alias("pr_weight"))
    is_pr = F.coalesce(is_normal() & (F.col("pr_weight") > 0) & (F.col("weight_lbs") == F.col("pr_weight")), F.lit(False))
    return sets.join(pr.hint("shuffle_hash"), [K, "exercise_title"]).withColumn("is_pr", is_pr)


def flag_pr_sets(sets: DataFrame) -> DataFrame:
    """Every set with its exercise's record weight and whether it ties that record."""
    return with_pr_flag(sets).select(K, "file_id", "line_no", "exercise_title", "set_type", "weight_lbs", "pr_weight", "is_pr")


def strength_forecast(sets: DataFrame, year: int = config.REPORT_YEAR, factor: float = config.GOAL_FACTOR,
                      lifts: tuple[str, ...] = config.MAIN_LIFTS) -> DataFrame:
    """Least-squares line of each main lift's monthly best 1RM, projected to December
    of `year` and compared with the goal."""
    rows = main_lift_rows(sets, lifts)
    monthly = rows.groupBy(K, "lift", "year", F.month("date").alias("m")).agg(F.max("estimated_1rm").alias("y"))
    monthly = monthly.withColumn("x", (F.col("year") * 12 + F.col("m")).cast("double"))
    fit = monthly.groupBy(K, "lift").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.regr_slope("y", "x").alias("slope_per_month"),
        F.regr_intercept("y", "x").alias("_intercept"),
    ).where(F.col("months_used") >= 3)
    goals = goal_progress(sets, factor=factor, lifts=lifts).select(K, "lift", "goal_1rm")
    target_x = float(year * 12 + 12)
    forecast = F.col("_intercept") + F.col("slope_per_month") * F.lit(target_x)
    return fit.join(goals, [K, "lift"], "left").select(
        K, "lift", "months_used", "slope_per_month", forecast.alias("forecast_1rm"), "goal_1rm",
        (forecast >= F.col("goal_1rm")).alias("reaches_goal"),
    )


def rpe_load_trend(sets: DataFrame) -> DataFrame:
    """Mean rated effort (RPE) against volume per lift family and week, to spot fatigue.

    Weeks begin on Monday. Unrated sets count for the volume but not for the mean. Beside each week
    stand the values of the latest earlier week with a rating."""
    lifted = family_sets(sets.where(is_normal() & (F.col("weight_lbs") > 0)))
    rated = F.when(F.col("rpe") > 0, F.col("rpe"))
    weeks = lifted.groupBy(K, "lift", F.to_date(F.date_trunc("week", F.col("date"))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sets"), F.count(rated).alias("rated_sets"), F.sum("volume").alias("volume"), F.avg(rated).alias("mean_rpe")
    )
    earlier = Window.partitionBy(K, "lift").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("mean_rpe").isNotNull(), F.struct("volume", "mean_rpe")), ignorenulls=True).over(earlier)
    return weeks.withColumn("_last", last).select(
        K, "lift", "week_start", "sets", "rated_sets", "volume", "mean_rpe",
        F.col("_last.volume").alias("previous_volume"), F.col("_last.mean_rpe").alias("previous_rpe"),
    )
