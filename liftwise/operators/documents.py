"""Nested result documents: per-exercise details, overview reports and the dashboard
datasets assembled per athlete.

Arrays are built last from flat results. Each array holds one athlete's rows of one
dataset, so its size follows one log (sets of an exercise, months, exercises), never
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators import balance, platform, profile, strength, summary, timeline
from liftwise.operators.summary import K


def exercise_details(sets: DataFrame) -> DataFrame:
    """Statistics and every set of each exercise, ordered by set position, then file
    order, so sets of different days interleave by position; unnumbered sets last."""
    item = F.struct(
        F.col("set_index").isNull().alias("_no_index"),
        F.col("set_index").alias("_index"),
        F.col("file_id").alias("_file"),
        F.col("line_no").alias("_line"),
        F.col("weight_lbs").alias("weight"),
        F.col("reps").cast("double").alias("reps"),
        F.col("volume").alias("volume"),
    )
    g = sets.groupBy(K, "exercise_title").agg(
        F.count(F.lit(1)).alias("sets_n"),
        F.avg("weight_lbs").alias("avg_weight"),
        F.max("weight_lbs").alias("max_weight"),
        F.avg("reps").alias("avg_reps"),
        F.max("reps").cast("double").alias("max_reps"),
        F.sum("volume").alias("total_volume"),
        F.sort_array(F.collect_list(item)).alias("_items"),
    )
    stats = F.struct(
        F.col("sets_n").alias("sets"), "avg_weight", "max_weight", "avg_reps", "max_reps", "total_volume"
    )
    sets_arr = F.transform(
        F.col("_items"), lambda e: F.struct(e["_index"].alias("set"), e["weight"].alias("weight"), e["reps"].alias("reps"), e["volume"].alias("volume"))
    )
    return g.select(K, "exercise_title", stats.alias("stats"), sets_arr.alias("sets"))


def overview_report(sets: DataFrame, n: int = config.OVERVIEW_TOP_N) -> DataFrame:
    """Totals and the `n` highest-volume exercises of each athlete."""
    totals = summary.overall_totals(sets)
    top = summary.top_n(summary.exercise_volume(sets), [K], [F.desc("volume"), F.asc("exercise_title")], n)
    arr = top.groupBy(K).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), F.col("exercise_title").alias("exercise"), "volume"))).alias(
            "top_exercises"
        )
    )
    return totals.join(arr, K, "left")


def _as_document(name: str, df: DataFrame, order: list[str | Column]) -> DataFrame:
    """One row per athlete: the dataset's rows as a JSON array sorted by `order`."""
    cols = [c for c in df.columns if c != K]
    rows = F.struct(*order, F.struct(*cols).alias("_row"))
    doc = F.transform(F.sort_array(F.collect_list(rows)), lambda e: e["_row"])
    return df.groupBy(K).agg(F.to_json(doc).alias("document")).select(K, F.lit(name).alias("dataset"), "document")


def dashboard_datasets(sets: DataFrame) -> dict[str, tuple[DataFrame, list[str | Column]]]:
    """The flat tables behind each dashboard dataset, with the order of their rows."""
    progress = strength.big_three_progress(sets)
    records = strength.personal_records(sets)
    return {
        "summary": (summary.overall_totals(sets), []),
        "category_summary": (summary.category_stats(sets), ["category"]),
        "time_analysis": (timeline.time_analysis(sets), ["grain", "bucket"]),
        "monthly_summary": (timeline.monthly_summary(sets), ["month"]),
        "big_three_analysis": (strength.big_three_stats(sets), ["lift"]),
        "big_three_progress": (progress, ["lift", "date"]),
        "big_three_trend": (strength.lift_trend(progress), ["lift", "date"]),
        "big_three_peak": (strength.lift_peak(progress), ["lift"]),
        "exercise_frequency": (summary.top_exercises_by_frequency(sets), ["rank"]),
        "exercise_volume": (summary.top_exercises_by_volume(sets), ["rank"]),
        "value_distribution": (profile.value_histogram(sets), ["measure", "bin"]),
        "category_analysis": (summary.category_ranking(sets), ["metric", "rank"]),
        "workout_balance": (summary.category_share(sets), ["category"]),
        "workout_dates": (timeline.training_dates(sets), ["rank"]),
        "recent_workouts": (workout_history(sets, together=(K,)), [-F.unix_date(F.to_date("date"))]),
        "personal_records": (records, ["lift"]),
        "training_zones": (strength.training_zones(records), ["lift", "zone"]),
        "goal_setting": (strength.goal_progress(sets), ["lift"]),
    }


def dashboard_documents(sets: DataFrame) -> DataFrame:
    """(athlete_id, dataset, document): every dashboard dataset of each athlete as one
    JSON document."""
    out = None
    for name, (df, order) in dashboard_datasets(sets).items():
        d = _as_document(name, df, order)
        out = d if out is None else out.unionByName(d)
    return out


def category_pages(sets: DataFrame, categories: list[str]) -> DataFrame:
    """Every athlete's top exercises in each of `categories`, best first. A category that the athlete
    never trained has an empty list, so that its page exists too."""
    top = summary.top_exercises_per_category(sets)
    details = [c for c in top.columns if c not in (K, "category")]
    exercises = F.sort_array(F.collect_list(F.struct("rank", *[c for c in details if c != "rank"])))
    lists = top.groupBy(K, "category").agg(exercises.alias("exercises"))
    every = sets.select(K).distinct().select(K, F.explode(F.array(*map(F.lit, categories))).alias("category"))
    return every.join(lists, [K, "category"], "left").withColumn("exercises", F.coalesce("exercises", F.array()))


def exercise_pages(sets: DataFrame) -> DataFrame:
    """Exercise detail documents keyed by slug; the title stays in each row because
    several titles can share one slug."""
    return exercise_details(sets).withColumn("slug", C.slug(F.col("exercise_title")))


def annual_sections(sets: DataFrame, export_files: DataFrame, year: int = config.REPORT_YEAR) -> dict[str, DataFrame]:
    """The tables behind each section of the annual report."""
    comparison = strength.pr_comparison(sets, year)
    monthly = strength.lift_monthly_max(sets, year)
    shift = balance.category_share_shift(sets, year)
    turnover = balance.exercise_turnover(sets, year)
    return {
        "overview": timeline.log_overview(sets, year),
        "sources": timeline.source_inventory(sets, export_files, year),
        "strength_records": strength.strength_records(sets, year),
        "lift_monthly_max": monthly,
        "lift_gain": strength.lift_gain(monthly),
        "pr_comparison": comparison,
        "improvement_summary": strength.improvement_summary(comparison),
        "top_improvers": strength.top_improvers(comparison),
        "stagnant_exercises": strength.stagnant_exercises(comparison),
        "bucket_totals": timeline.bucket_totals(sets, year),
        "training_frequency": timeline.training_frequency(sets, year),
        "avg_session_minutes": timeline.avg_session_minutes(sets, year),
        "period_intensity": balance.period_intensity(sets, year),
        "rep_range_mix": balance.rep_range_mix(sets, year),
        "category_share": summary.category_share(timeline.report_year(sets, year), ("period",)),
        "category_share_shift": shift,
        "focus_shifts": balance.focus_shifts(shift),
        "balance_verdicts": balance.balance_verdicts(sets, year),
        "undertrained_categories": balance.undertrained_categories(sets, year),
        "quarter_volume_change": timeline.quarter_volume_change(sets, year),
        "quarter_1rm_change": strength.quarter_1rm_change(sets, year),
        "volume_regression": balance.volume_regression(sets, year=year),
        "lift_regression": strength.lift_regression(sets, year=year),
        "top_exercises_per_bucket": timeline.top_exercises_per_bucket(sets, year),
        "exercise_turnover": turnover,
        "exercise_variety": balance.exercise_variety(turnover),
        "new_and_dropped": balance.turnover_lists(turnover),
        "period_changes": balance.period_changes(sets, year),
        "highlights": balance.highlights(sets, year),
        "strength_findings": balance.strength_findings(sets, year),
        "improvement_findings": balance.improvement_findings(sets, year),
        "focus_areas": strength.focus_areas(comparison),
        "record_leaderboard": strength.record_leaderboard(sets, year),
    }


def exploration_sections(set_log: DataFrame, sets: DataFrame) -> dict[str, DataFrame]:
    return {
        "preview": profile.log_preview(set_log),
        "null_counts": profile.null_counts(set_log),
        "numeric_profile": profile.numeric_profile(set_log),
        "distinct_exercises": sets.select(K, "exercise_title").distinct(),
        "exercise_frequency": summary.top_exercises_by_frequency(sets),
        "exercise_volume": summary.top_exercises_by_volume(sets),
        "exercise_stats": summary.exercise_stats(sets),
        "set_position_matrix": summary.set_position_matrix(sets),
        "value_histogram": profile.value_histogram(sets),
        "density_curve": profile.density_curve(sets),
    }


def category_sections(set_log: DataFrame, rules: DataFrame, sets: DataFrame) -> dict[str, DataFrame]:
    return {
        "category_assignment": summary.category_assignment(set_log, rules),
        "category_stats": summary.category_stats(sets),
        "category_share": summary.category_share(sets),
        "category_ranking": summary.category_ranking(sets),
        "top_exercises_per_category": summary.top_exercises_per_category(sets),
    }


def with_provenance(sets: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attach the export file name and its text before the first dot."""
    files = export_files.select("file_id", F.col("file_name").alias("file_source"))
    return sets.join(files, "file_id", "left").withColumn("file_date", F.substring_index("file_source", ".", 1))


def progress_sections(sets: DataFrame, export_files: DataFrame) -> dict[str, DataFrame]:
    tagged = with_provenance(sets, export_files)
    return {
        "sets_per_file": tagged.groupBy(K, "file_source", "file_date").agg(F.count(F.lit(1)).alias("sets")),
        "exercise_set_counts": tagged.groupBy(K, "exercise_title").agg(F.count(F.lit(1)).alias("sets")),
        "daily_set_counts": summary.daily_set_counts(tagged),
        "daily_volume": summary.daily_volume(tagged),
        "exercise_progress": strength.exercise_progress(tagged),
        "record_leaderboard": strength.record_leaderboard(tagged),
        "best_volume_day": strength.best_volume_day(tagged),
    }




def one_decimal(value: Column) -> Column:
    """Rounded by the number's exact binary value: 72.45 is stored slightly above and gives 72.5."""
    return F.replace(F.format_number(value, 1), F.lit(","), F.lit("")).cast("double")


def workout_history(sets: DataFrame, index: int | None = None, days: int = 3, together: tuple[str, ...] = (K, "date")) -> DataFrame:
    """Training days, newest first, each with its workouts, their exercises and sets.

    Records are flagged against the whole log before paging, so a page shows the same
    flags as the full history. Children appear in first-seen file order. With `index`,
    only the page of `days` dates starting at `index * days` is returned.

    The sets are brought together once, by day, and nested where they are. Who groups the days
    further can name the columns of that grouping in `together`.
    """
    flagged = strength.with_pr_flag(sets)
    if index is not None:
        pages = timeline.page_dates(timeline.training_dates(sets), index, days).select(K, "date")
        flagged = flagged.join(pages, [K, "date"], "left_semi")
    seen = F.struct("file_id", "line_no")
    detail = F.struct(
        seen.alias("_seen"), F.col("reps"), F.col("weight_lbs").alias("weight"), F.col("exercise_notes").alias("notes"),
        F.col("is_pr"), F.col("set_type"),
    )
    used = flagged.select(K, "date", "title", "exercise_title", "file_id", "line_no", "reps", "weight_lbs", "exercise_notes", "is_pr", "set_type", "volume")
    ex = used.repartition(*together).groupBy(K, "date", "title", "exercise_title").agg(
        F.min(seen).alias("_seen"),
        F.count(F.lit(1)).alias("sets"),
        F.sum("reps").cast("bigint").alias("total_reps"),
        one_decimal(F.avg("weight_lbs")).alias("avg_weight"),
        F.sum("volume").alias("_volume"),
        F.transform(F.sort_array(F.collect_list(detail)), lambda e: e.dropFields("_seen")).alias("set_details"),
    )
    wk = ex.groupBy(K, "date", "title").agg(
        F.min("_seen").alias("_seen"),
        F.count(F.lit(1)).alias("exercise_count"),
        F.sum("_volume").alias("volume"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("_seen", F.col("exercise_title").alias("name"), "sets", "total_reps", "avg_weight", "set_details"))),
            lambda e: e.dropFields("_seen"),
        ).alias("exercises"),
    )
    day = wk.groupBy(K, "date").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_seen", F.col("title").alias("name"), "exercise_count", "volume", "exercises"))),
            lambda e: e.dropFields("_seen"),
        ).alias("workouts")
    )
    return day.select(K, F.date_format("date", "yyyy-MM-dd").alias("date"), "workouts")


def lookup_pages(sets: DataFrame, categories: list[str]) -> DataFrame:
    """The page behind every month and category an athlete can pick.

    Each athlete has a month page for every calendar month from the first to the last with sets,
    and a page for every category. What wasn't logged shows as zeros or an empty list; the totals
    of category pages are null."""
    top = "array<struct<exercise: string, volume: double>>"
    months = timeline.monthly_summary(sets)
    spans = sets.groupBy(K).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = spans.select(K, F.explode(platform.months_from(F.col("first"), F.col("last"))).alias("month"))
    zeros = {"workouts": F.lit(0), "sets": F.lit(0), "volume": F.lit(0.0), "duration_minutes": F.lit(0.0), "top_exercises": F.array().cast(top)}
    month_pages = every.join(months, [K, "month"], "left").select(
        K, F.lit("month").alias("kind"), F.col("month").alias("page"), *[F.coalesce(c, zero).alias(c) for c, zero in zeros.items()]
    )
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.col("exercise_title").alias("exercise"), F.col("total_volume").alias("volume"))))
    lists = summary.top_exercises_per_category(sets).groupBy(K, "category").agg(
        F.transform(ranked, lambda e: F.struct(e["exercise"].alias("exercise"), e["volume"].alias("volume"))).alias("top_exercises")
    )
    picks = spans.select(K, F.explode(F.array(*map(F.lit, categories))).alias("category"))
    category_pages = picks.join(lists, [K, "category"], "left").select(
        K, F.lit("category").alias("kind"), F.col("category").alias("page"), F.lit(None).cast("bigint").alias("workouts"), F.lit(None).cast("bigint").alias("sets"),
        F.lit(None).cast("double").alias("volume"), F.lit(None).cast("double").alias("duration_minutes"),
        F.coalesce("top_exercises", zeros["top_exercises"]).alias("top_exercises"),
    )
    return month_pages.unionByName(category_pages)
