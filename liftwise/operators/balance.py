"""Annual-report comparisons: category balance, period changes, exercise turnover and
rule-based findings.

Findings are tables with a code column and the supporting number, one row per rule
that fires, built with `explode` over an array of conditional structs so each athlete
is handled in one pass without joins per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators import strength, timeline
from liftwise.operators.summary import K, category_share, top_n
from liftwise.operators.timeline import report_year

Q1, LATER = config.PERIODS


def _vol_in(cats: tuple[str, ...]) -> Column:
    return F.sum(F.when(F.col("category").isin(*cats), F.col("volume")).otherwise(F.lit(0.0)))


def category_share_shift(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Change in each muscle group's share of volume from the first quarter to later."""
    shares = category_share(report_year(sets, year), ("period",))
    g = shares.groupBy(K, "category").agg(
        F.max(F.when(F.col("period") == Q1, F.lit(1))).alias("_in_q1"),
        F.max(F.when(F.col("period") == Q1, F.col("percentage"))).alias("_q1"),
        F.max(F.when(F.col("period") == LATER, F.lit(1))).alias("_in_later"),
        F.max(F.when(F.col("period") == LATER, F.col("percentage"))).alias("_later"),
    )
    q1 = F.when(F.col("_in_q1").isNull(), F.lit(0.0)).otherwise(F.col("_q1"))
    later = F.when(F.col("_in_later").isNull(), F.lit(0.0)).otherwise(F.col("_later"))
    return g.select(K, "category", q1.alias("q1_pct"), later.alias("later_pct"), (later - q1).alias("change"))


def focus_shifts(shift: DataFrame, points: float = config.FOCUS_SHIFT_POINTS) -> DataFrame:
    """Muscle groups whose share moved by more than three points, largest first."""
    moved = shift.where(F.abs(F.col("change")) > points)
    r = top_n(moved, [K], [F.desc(F.abs(F.col("change"))), F.asc("category")], None)
    return r.select(
        K, F.col("rank").cast("int"), "category", "change",
        F.when(F.col("change") > 0, "increased").otherwise("decreased").alias("direction"),
    )


def scope_volumes(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Push, pull, upper and lower volume per athlete for the year and each period."""
    rows = report_year(sets, year).withColumn("scope", F.explode(F.array(F.lit("year"), F.col("period"))))
    return rows.groupBy(K, "scope").agg(
        _vol_in(config.PUSH_CATEGORIES).alias("push"),
        _vol_in(config.PULL_CATEGORIES).alias("pull"),
        _vol_in(config.UPPER_CATEGORIES).alias("upper"),
        _vol_in(config.LOWER_CATEGORIES).alias("lower"),
    )


def balance_verdicts(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Push-to-pull and upper-to-lower ratios for the report year and each period, with verdicts."""
    v = scope_volumes(sets, year)
    pp = C.ratio(F.col("push"), F.col("pull"))
    ul = C.ratio(F.col("upper"), F.col("lower"))
    pp_verdict = F.when(pp > config.PUSH_PULL_HIGH, "needs_pull").when(pp < config.PUSH_PULL_LOW, "needs_push").otherwise("balanced")
    ul_verdict = F.when(ul > config.UPPER_LOWER_HIGH, "needs_lower").when(ul < config.UPPER_LOWER_LOW, "needs_upper").otherwise("balanced")
    axes = F.array(
        F.struct(F.lit("push_pull").alias("axis"), pp.alias("ratio"), pp_verdict.alias("verdict")),
        F.struct(F.lit("upper_lower").alias("axis"), ul.alias("ratio"), ul_verdict.alias("verdict")),
    )
    return v.select(K, "scope", F.inline(axes))


def undertrained_categories(sets: DataFrame, year: int = config.REPORT_YEAR, floor: float = config.UNDERTRAINED_PCT) -> DataFrame:
    """Major muscle groups under 15 percent of the report-year volume."""
    shares = category_share(report_year(sets, year))
    return shares.where(F.col("category").isin(*config.MAJOR_CATEGORIES) & (F.col("percentage") < floor)).select(
        K, "category", "volume", "percentage"
    )


def volume_regression(sets: DataFrame, prev_q: str = "Q3", cur_q: str = "Q4", year: int = config.REPORT_YEAR) -> DataFrame:
    """Verdict on the volume change from the third to the fourth quarter."""
    rows = report_year(sets, year).where(F.col("quarter").isin(prev_q, cur_q))
    prev, cur = F.col("quarter") == prev_q, F.col("quarter") == cur_q
    g = rows.groupBy(K).agg(
        F.sum(F.when(prev, F.col("volume"))).alias("q3_volume"),
        F.sum(F.when(cur, F.col("volume"))).alias("q4_volume"),
        F.count_distinct(F.when(cur, F.col("title"))).alias("q4_workouts"),
        F.count_if(prev).alias("_n_prev"),
        F.count_if(cur).alias("_n_cur"),
    ).where((F.col("_n_prev") > 0) & (F.col("_n_cur") > 0))
    change = C.pct_change(F.col("q4_volume"), F.col("q3_volume"))
    verdict = F.when(change < config.SIGNIFICANT_DECLINE_PCT, "significant_decline").when(change < 0, "declined").otherwise("increased")
    return g.select(K, "q3_volume", "q4_volume", change.alias("change_pct"), verdict.alias("verdict"), "q4_workouts")


def period_volume_change(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    rows = report_year(sets, year)
    g = rows.groupBy(K).agg(
        F.sum("volume").alias("total_volume"),
        F.sum(F.when(F.col("period") == Q1, F.col("volume")).otherwise(0.0)).alias("_q1"),
        F.sum(F.when(F.col("period") == LATER, F.col("volume")).otherwise(0.0)).alias("_later"),
    )
    return g.withColumn("volume_change_pct", C.pct_change(F.col("_later"), F.col("_q1"))).drop("_q1", "_later")


def top_category(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    shares = category_share(report_year(sets, year))
    first = top_n(shares, [K], [F.desc("volume"), F.asc("category")], 1)
    return first.select(K, F.col("category").alias("top_category"), F.col("percentage").alias("top_share"))


def highlights(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Strongest improvement, most-trained muscle group and volume trend of the report year."""
    best = strength.top_improvers(strength.pr_comparison(sets, year), 1).select(
        K, F.col("exercise_title").alias("best_exercise"), F.col("gain_pct").alias("best_gain_pct")
    )
    vol = period_volume_change(sets, year)
    return (
        vol.join(top_category(sets, year), K, "left")
        .join(best, K, "left")
        .select(
            K, "best_exercise", "best_gain_pct", "top_category", "top_share", "total_volume", "volume_change_pct",
            F.when(F.col("volume_change_pct") > 0, "increasing").otherwise("decreasing").alias("trend"),
        )
    )


def _year_ratios(sets: DataFrame, year: int) -> DataFrame:
    v = balance_verdicts(sets, year).where(F.col("scope") == "year")
    return v.groupBy(K).agg(
        F.max(F.when(F.col("axis") == "push_pull", F.col("ratio"))).alias("push_pull"),
        F.max(F.when(F.col("axis") == "upper_lower", F.col("ratio"))).alias("upper_lower"),
    )


FINDING_TYPE = "array<struct<code:string,subject:string,value:double>>"


def finding(code: str, cond: Column, subject: Column, value: Column) -> Column:
    """A finding struct when `cond` holds (a null condition never fires), else null."""
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(F.lit(code).alias("code"), subject.cast("string").alias("subject"), value.cast("double").alias("value")),
    )


def explode_findings(base: DataFrame, fired: Column, default: str) -> DataFrame:
    """One row per finding in `fired` (an array), or one `default` row when it is empty."""
    fallback = F.array(
        F.struct(F.lit(default).alias("code"), F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("value"))
    )
    chosen = F.when(F.size(fired) > 0, fired).otherwise(fallback)
    return base.select(K, F.explode(chosen).alias("f")).select(K, "f.code", "f.subject", "f.value")


def athlete_year_profile(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Per athlete with rows in the report year, in one aggregation: period volumes,
    balance ratios, the share of each major category, and the later period's
    workouts per week (null without later rows)."""
    rows = report_year(sets, year)
    later = F.col("period") == LATER
    cat = F.col("category")
    g = rows.groupBy(K).agg(
        F.sum("volume").alias("total_volume"),
        F.sum(F.when(F.col("period") == Q1, F.col("volume")).otherwise(0.0)).alias("_q1"),
        F.sum(F.when(later, F.col("volume")).otherwise(0.0)).alias("_later"),
        _vol_in(config.PUSH_CATEGORIES).alias("_push"),
        _vol_in(config.PULL_CATEGORIES).alias("_pull"),
        _vol_in(config.UPPER_CATEGORIES).alias("_upper"),
        _vol_in(config.LOWER_CATEGORIES).alias("_lower"),
        *[F.sum(F.when(cat == c, F.col("volume"))).alias(f"_v_{c}") for c in config.MAJOR_CATEGORIES],
        F.count_if(later).alias("_n_later"),
        F.count_distinct(F.when(later, F.col("title"))).alias("_w_later"),
        (F.datediff(F.max(F.when(later, F.col("date"))), F.min(F.when(later, F.col("date")))) / F.lit(7.0)).alias("_weeks_later"),
    )
    shares = F.array(
        *[
            F.when(
                F.col(f"_v_{c}").isNotNull(),
                F.struct(F.lit(c).alias("category"), (C.safe_div(F.col(f"_v_{c}"), F.col("total_volume")) * 100.0).alias("percentage")),
            )
            for c in config.MAJOR_CATEGORIES
        ]
    )
    return g.select(
        K,
        "total_volume",
        C.pct_change(F.col("_later"), F.col("_q1")).alias("volume_change_pct"),
        C.ratio(F.col("_push"), F.col("_pull")).alias("push_pull"),
        C.ratio(F.col("_upper"), F.col("_lower")).alias("upper_lower"),
        F.array_compact(shares).alias("major_shares"),
        F.when(F.col("_n_later") > 0, C.ratio(F.col("_w_later").cast("double"), F.col("_weeks_later"))).alias("later_per_week"),
    )


def strength_findings(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Strengths of the report year: strong 1RM progression, volume growth, balanced
    push and pull, consistent later frequency; `steady_training` when none applies."""
    prof = athlete_year_profile(sets, year)
    summ = strength.improvement_summary(strength.pr_comparison(sets, year)).select(K, "avg_gain_pct")
    base = prof.join(summ, K, "left")
    none = F.lit(None)
    lo, hi = config.BALANCED_PUSH_PULL
    rules = [
        ("strong_progression", F.col("avg_gain_pct") > config.STRONG_PROGRESSION_PCT, none, F.col("avg_gain_pct")),
        ("volume_growth", F.col("volume_change_pct") > config.VOLUME_GROWTH_PCT, none, F.col("volume_change_pct")),
        ("balanced_push_pull", F.col("push_pull").between(lo, hi), none, F.col("push_pull")),
        ("consistent_frequency", F.col("later_per_week") >= config.CONSISTENT_PER_WEEK, none, F.col("later_per_week")),
    ]
    fired = F.array_compact(F.array(*[finding(*r) for r in rules]))
    return explode_findings(base, fired, "steady_training").select(K, "code", "value")


def improvement_findings(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """What to improve: pull or lower-body volume, stagnating exercises, and each major
    category under the undertrained share; `keep_course` when none applies."""
    prof = athlete_year_profile(sets, year)
    summ = strength.improvement_summary(strength.pr_comparison(sets, year)).select(K, "improved", "stagnant")
    base = prof.join(summ, K, "left")
    none = F.lit(None)
    rules = [
        ("needs_pull", F.col("push_pull") > config.PUSH_PULL_HIGH, none, F.col("push_pull")),
        ("needs_lower", F.col("upper_lower") > config.UPPER_LOWER_HIGH, none, F.col("upper_lower")),
        ("address_stagnation", F.col("stagnant") > config.STAGNATION_SHARE * F.col("improved"), none, F.col("stagnant")),
    ]
    under = F.transform(
        F.filter(F.col("major_shares"), lambda e: e["percentage"] < config.UNDERTRAINED_PCT),
        lambda e: F.struct(F.lit("undertrained").alias("code"), e["category"].alias("subject"), e["percentage"].alias("value")),
    )
    fired = F.concat(F.array_compact(F.array(*[finding(*r) for r in rules])), under)
    return explode_findings(base, fired, "keep_course")


def normal_sets_in_year(sets: DataFrame, year: int) -> DataFrame:
    return report_year(sets, year).where(strength.is_normal())


def period_intensity(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Mean weight and reps of normal sets per period of the report year."""
    return normal_sets_in_year(sets, year).groupBy(K, "period").agg(
        F.count(F.lit(1)).alias("sets"), F.avg("weight_lbs").alias("avg_weight"), F.avg("reps").alias("avg_reps")
    )


def rep_range_mix(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Share of normal sets in heavy, moderate and high rep ranges per period."""
    rows = normal_sets_in_year(sets, year).withColumn("rep_range", C.rep_range(F.col("reps")))
    labels = [label for _, label in config.REP_RANGES] + [config.REP_RANGE_TOP]
    g = rows.groupBy(K, "period").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("rep_range") == lab).alias(f"_r{i}") for i, lab in enumerate(labels)],
    )
    ranges = F.array(*[F.struct(F.lit(lab).alias("rep_range"), F.col(f"_r{i}").alias("sets")) for i, lab in enumerate(labels)])
    return g.select(K, "period", "_n", F.inline(ranges)).select(
        K, "period", "rep_range", "sets", (F.col("sets") / F.col("_n") * 100.0).alias("percentage")
    )


def period_metrics(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """The six period metrics of the report year in one scan: rows are first reduced to
    sessions (athlete, period, title, date), then sessions to periods."""
    normal = strength.is_normal()
    per_session = report_year(sets, year).groupBy(K, "period", "title", "date").agg(
        F.sum("volume").alias("volume"),
        F.count("set_index").alias("sets"),
        F.sum(F.when(normal, F.col("weight_lbs"))).alias("normal_weight"),
        F.count_if(normal).alias("normal_sets"),
        F.min_by("workout_duration", F.struct("file_id", "line_no")).alias("length"),
    )
    per = per_session.groupBy(K, "period").agg(
        F.sum("volume").alias("volume"),
        F.count_distinct("title").alias("workouts"),
        F.sum("sets").cast("double").alias("sets"),
        (F.datediff(F.max("date"), F.min("date")) / F.lit(7.0)).alias("weeks"),
        F.sum("normal_weight").alias("_w"),
        F.sum("normal_sets").alias("_n"),
        F.avg("length").alias("session_minutes"),
    )
    return per.select(
        K, "period", "volume",
        C.safe_div(F.col("volume"), F.col("workouts")).alias("avg_volume_per_workout"),
        "sets",
        C.ratio(F.col("workouts").cast("double"), F.col("weeks")).alias("workouts_per_week"),
        F.coalesce(C.safe_div(F.col("_w"), F.col("_n")), F.lit(0.0)).alias("avg_weight"),
        "session_minutes",
    )


def period_changes(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """First-quarter against later values of six metrics, for athletes with rows in both
    periods; a non-positive first-quarter value gives 0 for volume, frequency and session
    length and no change for the others."""
    per = period_metrics(sets, year)
    metrics = ["volume", "avg_volume_per_workout", "sets", "workouts_per_week", "avg_weight", "session_minutes"]
    wide = per.groupBy(K).agg(
        F.count(F.lit(1)).alias("_periods"),
        *[F.max(F.when(F.col("period") == p, F.col(m))).alias(f"{m}__{p}") for m in metrics for p in (Q1, LATER)],
    ).where(F.col("_periods") == 2)
    zero_when_no_base = {"volume", "workouts_per_week", "session_minutes"}

    def metric_row(m: str) -> Column:
        q1 = F.col(f"{m}__{Q1}")
        later = F.col(f"{m}__{LATER}")
        change = F.when(q1 > 0, (later - q1) / q1 * 100.0)
        if m in zero_when_no_base:
            change = change.otherwise(F.lit(0.0))
        return F.struct(F.lit(m).alias("metric"), q1.cast("double").alias("q1"), later.cast("double").alias("later"), change.alias("change_pct"))

    out = wide.select(K, F.inline(F.array(*[metric_row(m) for m in metrics])))
    direction = F.when(F.col("change_pct").isNull(), F.lit(None)).when(F.col("change_pct") > 0, "increased").otherwise("decreased")
    return out.withColumn("direction", direction)


def exercise_turnover(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Each report-year exercise classed as new, dropped or common between periods."""
    g = report_year(sets, year).groupBy(K, "exercise_title").agg(
        F.max((F.col("period") == Q1).cast("int")).alias("_q1"),
        F.max((F.col("period") == LATER).cast("int")).alias("_later"),
    )
    status = F.when((F.col("_q1") == 1) & (F.col("_later") == 1), "common").when(F.col("_q1") == 1, "dropped").otherwise("new")
    return g.select(K, "exercise_title", status.alias("status"))


def exercise_variety(turnover: DataFrame) -> DataFrame:
    """Distinct exercises per period and how many are new or dropped."""
    s = F.col("status")
    return turnover.groupBy(K).agg(
        F.count_if(s.isin("common", "dropped")).alias("q1"),
        F.count_if(s.isin("common", "new")).alias("later"),
        F.count_if(s == "new").alias("new"),
        F.count_if(s == "dropped").alias("dropped"),
    )


def turnover_lists(turnover: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` new and dropped exercises by name, as the report lists them."""
    lists = turnover.where(F.col("status").isin("new", "dropped"))
    return top_n(lists, [K, "status"], [F.asc("exercise_title")], n)
