"""Calendar analyses: sessions, bucket totals, training time, frequency and dates.

A session is (athlete, title, date): two same-title sessions on one day merge. Distinct
counts are computed from rows for every grain, never added up from finer grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators.summary import K, top_n


def workouts(count_by: str = "title") -> Column:
    """Distinct workouts: routine titles (the default, as the dashboard counts them) or
    sessions, (title, date), with `count_by="session"`."""
    if count_by == "title":
        return F.count_distinct("title")
    if count_by == "session":
        return F.count_distinct("title", "date")
    raise ValueError("count_by must be 'title' or 'session'")


def report_year(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Rows of one calendar year."""
    return sets.where(F.col("year") == year)


def sessions(sets: DataFrame) -> DataFrame:
    """Earliest start to latest end per (athlete, title, date), in minutes."""
    return (
        sets.groupBy(K, "title", "date")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
        .withColumn("minutes", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")) / F.lit(60.0))
    )


def _grain_buckets(grains: list[tuple[str, Column, Column | None]]) -> Column:
    """Array of (grain, bucket) pairs for the grains whose condition holds."""
    items = []
    for grain, bucket, cond in grains:
        s = F.struct(F.lit(grain).alias("grain"), bucket.cast("string").alias("bucket"))
        items.append(s if cond is None else F.when(cond, s))
    return F.array_compact(F.array(*items))


def with_buckets(df: DataFrame, grains: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """One row per input row and grain it belongs to, with `grain` and `bucket`."""
    return df.withColumn("_gb", F.explode(_grain_buckets(grains))).select("*", "_gb.grain", "_gb.bucket").drop("_gb")


def month_year_grains() -> list[tuple[str, Column, Column | None]]:
    return [("month", F.col("month"), None), ("year", F.col("year"), None)]


def all_grains(year: int = config.REPORT_YEAR) -> list[tuple[str, Column, Column | None]]:
    in_year = F.col("year") == year
    return month_year_grains() + [("quarter", F.col("quarter"), in_year), ("period", F.col("period"), in_year)]


def bucket_totals(sets: DataFrame, year: int = config.REPORT_YEAR, count_by: str = "title") -> DataFrame:
    """Totals per month and year over the log, and per quarter and period of the report
    year; `workouts` counts distinct titles. The sets are summed per workout and exercise before
    these sums enter their buckets."""
    workout = ["title", "date"] if count_by == "session" else ["title"]
    sums = sets.groupBy(K, "month", "year", "quarter", "period", *workout, "exercise_title").agg(
        F.sum("volume").alias("volume"), F.count("set_index").alias("sets")
    )
    rows = with_buckets(sums, all_grains(year))
    return (
        rows.groupBy(K, "grain", "bucket")
        .agg(
            F.sum("volume").alias("volume"),
            workouts(count_by).alias("workouts"),
            F.sum("sets").alias("sets"),
            F.count_distinct("exercise_title").alias("exercises"),
        )
        .withColumn("avg_volume_per_workout", C.safe_div(F.col("volume"), F.col("workouts")))
    )


def session_minutes_by_bucket(sets: DataFrame, grains: list[tuple[str, Column, Column | None]]) -> DataFrame:
    s = sessions(sets).select(
        K,
        F.date_format("date", "yyyy-MM").alias("month"),
        F.year("date").alias("year"),
        "minutes",
    )
    return with_buckets(s, grains).groupBy(K, "grain", "bucket").agg(F.sum("minutes").alias("duration_minutes"))


def time_analysis(sets: DataFrame, count_by: str = "title") -> DataFrame:
    """Workouts, volume, sets and session minutes per athlete and month or year."""
    grains = month_year_grains()
    workout = ["title", "date"] if count_by == "session" else ["title"]
    sums = sets.groupBy(K, "month", "year", *workout).agg(F.sum("volume").alias("volume"), F.count("set_index").alias("sets"))
    totals = with_buckets(sums, grains).groupBy(K, "grain", "bucket").agg(
        workouts(count_by).alias("workouts"),
        F.sum("volume").alias("volume"),
        F.sum("sets").alias("sets"),
    )
    minutes = session_minutes_by_bucket(sets, grains)
    return totals.join(minutes, [K, "grain", "bucket"], "left").select(
        K, "grain", "bucket", "workouts", "volume", "sets", F.coalesce("duration_minutes", F.lit(0.0)).alias("duration_minutes")
    )


def first_session_lengths(sets: DataFrame) -> DataFrame:
    """Per session, the workout_duration of its first row in file order."""
    return sets.groupBy(K, "title", "date", "period").agg(
        F.min_by("workout_duration", F.struct("file_id", "line_no")).alias("length")
    )


def avg_session_minutes(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Mean session length per period of the report year, from each session's first logged length."""
    lengths = first_session_lengths(report_year(sets, year))
    return lengths.groupBy(K, "period").agg(F.count(F.lit(1)).alias("sessions"), F.avg("length").alias("minutes"))


def training_frequency(sets: DataFrame, year: int = config.REPORT_YEAR, count_by: str = "title") -> DataFrame:
    """Workouts per week in each period: distinct workouts over the period's date span."""
    per = report_year(sets, year).groupBy(K, "period").agg(
        workouts(count_by).alias("workouts"),
        (F.datediff(F.max("date"), F.min("date")) / F.lit(7.0)).alias("weeks"),
    )
    return per.withColumn("per_week", C.ratio(F.col("workouts").cast("double"), F.col("weeks")))


def log_overview(sets: DataFrame, year: int = config.REPORT_YEAR, count_by: str = "title") -> DataFrame:
    """One-line summary of each athlete's report year."""
    o = report_year(sets, year).groupBy(K).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        workouts(count_by).alias("workouts"),
        F.sum("volume").alias("volume"),
        F.count_distinct("exercise_title").alias("exercises"),
        F.count_distinct("category").alias("categories"),
    )
    days = F.datediff("last_date", "first_date")
    return o.select(
        K, "first_date", "last_date", days.alias("days"), (days / F.lit(30.0)).alias("months"), "workouts",
        C.safe_div(F.col("workouts").cast("double"), days / F.lit(7.0)).alias("per_week"),
        "volume", "exercises", "categories",
    )


def training_dates(sets: DataFrame) -> DataFrame:
    """Distinct training dates, newest first, with labels and the total count."""
    dates = sets.select(K, "date").distinct()
    w = Window.partitionBy(K)
    return dates.select(
        K,
        F.row_number().over(w.orderBy(F.desc("date"))).cast("int").alias("rank"),
        "date",
        F.date_format("date", config.DATE_LABEL_FORMAT).alias("label"),
        F.count(F.lit(1)).over(w).alias("total"),
    )


def page_dates(dates: DataFrame, index: int = 0, days: int = 3) -> DataFrame:
    """One page of `training_dates`, starting at `index * days`; empty past the end."""
    first = index * days + 1
    return dates.where(F.col("rank").between(first, first + days - 1))


def quarter_volume_change(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Report-year volume per quarter and its change from the previous quarter with data."""
    q = report_year(sets, year).groupBy(K, "quarter").agg(F.sum("volume").alias("volume"))
    prev = F.lag("volume").over(Window.partitionBy(K).orderBy("quarter"))
    return q.withColumn("change_pct", C.safe_div(F.col("volume") - prev, prev) * 100.0)


def monthly_summary(sets: DataFrame, n: int = config.MONTH_TOP_N, count_by: str = "title") -> DataFrame:
    """Per month: workouts, sets, volume, session minutes and the top exercises.

    The sets are read once: they are summed per session and exercise, and these sums then count both
    for their session and for their exercise in the month."""
    sums = sets.groupBy(K, "month", "title", "date", "exercise_title").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("volume").alias("volume"), F.min("start_time").alias("start"), F.max("end_time").alias("end")
    )
    session = F.struct(F.col("title"), F.col("date"), F.lit(None).cast("string").alias("exercise"))
    exercise = F.struct(F.lit(None).cast("string").alias("title"), F.lit(None).cast("date").alias("date"), F.col("exercise_title").alias("exercise"))
    parts = sums.select(K, "month", "sets", "volume", "start", "end", F.explode(F.array(session, exercise)).alias("of"))
    parts = parts.groupBy(K, "month", "of").agg(
        F.sum("sets").alias("sets"), F.sum("volume").alias("volume"),
        (F.timestamp_diff("SECOND", F.min("start"), F.max("end")) / F.lit(60.0)).alias("minutes"),
    ).select(K, "month", "of.*", "sets", "volume", "minutes")
    is_session = F.col("title").isNotNull()
    ranked = top_n(parts.withColumn("is_session", is_session), [K, "month", "is_session"], [F.desc("volume"), F.asc("exercise")], None)
    top = F.when(~is_session & (F.col("rank") <= n), F.struct("rank", "exercise", "volume"))
    return ranked.groupBy(K, "month").agg(
        workouts(count_by).alias("workouts"),
        F.sum(F.when(is_session, F.col("sets"))).alias("sets"),
        F.sum(F.when(is_session, F.col("volume"))).alias("volume"),
        F.coalesce(F.sum(F.when(is_session, F.col("minutes"))), F.lit(0.0)).alias("duration_minutes"),
        F.transform(F.sort_array(F.collect_list(top)), lambda e: e.dropFields("rank")).alias("top_exercises"),
    )


def summary_for_month(summary: DataFrame, month: str | None = None, as_of: str | None = None) -> DataFrame:
    """One month of `monthly_summary` per athlete: the named month, with zeros and no
    exercises where the athlete has no data in it, or the `as_of` month falling back to the
    athlete's latest month with data before it."""
    if month is not None:
        values = [c for c in summary.columns if c not in (K, "month")]
        named = summary.groupBy(K).agg(F.max(F.when(F.col("month") == month, F.struct(*values))).alias("_m"))
        empty = {c: F.array() if c == "top_exercises" else F.lit(0) for c in values}
        filled = {c: F.when(F.col("_m").isNull(), empty[c].cast(summary.schema[c].dataType)).otherwise(F.col("_m")[c]) for c in values}
        return named.select(K, F.lit(month).alias("month"), *[filled[c].alias(c) for c in values])
    if as_of is None:
        return summary
    cur = F.date_format(F.to_date(F.lit(as_of)), "yyyy-MM")
    eligible = summary.where(F.col("month") <= cur)
    w = Window.partitionBy(K).orderBy(F.desc("month"))
    return eligible.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def top_exercises_per_bucket(sets: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Top exercises by volume per month, report-year quarter and report-year period."""
    in_year = F.col("year") == year
    grains = [("month", F.col("month"), None), ("quarter", F.col("quarter"), in_year), ("period", F.col("period"), in_year)]
    sums = sets.groupBy(K, "month", "year", "quarter", "period", "exercise_title").agg(F.sum("volume").alias("volume"))
    rows = with_buckets(sums, grains)
    vol = rows.groupBy(K, "grain", "bucket", "exercise_title").agg(F.sum("volume").alias("volume"))
    w = Window.partitionBy(K, "grain", "bucket").orderBy(F.desc("volume"), F.asc("exercise_title"))
    n = F.when(F.col("grain") == "period", config.PERIOD_TOP_N).otherwise(
        F.when(F.col("grain") == "quarter", config.QUARTER_TOP_N).otherwise(config.MONTH_TOP_N)
    )
    # The largest limit stands by itself too: Spark applies a literal one before the shuffle.
    most = max(config.PERIOD_TOP_N, config.QUARTER_TOP_N, config.MONTH_TOP_N)
    ranked = vol.withColumn("rank", F.row_number().over(w)).where((F.col("rank") <= most) & (F.col("rank") <= n))
    return ranked.select(K, "grain", "bucket", "rank", "exercise_title", "volume")


def source_inventory(sets: DataFrame, export_files: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Export files that still contribute sets in the report year."""
    rows = report_year(sets, year)
    per_file = rows.groupBy(K, "file_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_file.join(export_files.select("file_id", "file_name"), "file_id", "left")
    return named.groupBy(K).agg(
        F.count_distinct("file_name").alias("files"),
        F.sort_array(F.collect_set("file_name")).alias("file_names"),
        F.sum("n").alias("sets"),
    )


def weekly_streaks(sets: DataFrame) -> DataFrame:
    """Runs of consecutive training weeks (Monday-based) per athlete, with the start and
    end week, their length, and whether the run is the athlete's longest. Weeks are
    numbered from a fixed Monday, so a run is where week number minus rank is constant;
    the only window is over one athlete's distinct weeks, which the calendar bounds."""
    weeks = sets.select(K, F.to_date(F.date_trunc("week", F.col("date"))).alias("week")).distinct()
    index = F.floor(F.datediff(F.col("week"), F.to_date(F.lit("1970-01-05"))) / 7)
    ranked = weeks.withColumn("_run", index - F.row_number().over(Window.partitionBy(K).orderBy("week")))
    runs = ranked.groupBy(K, "_run").agg(
        F.min("week").alias("streak_start"), F.max("week").alias("streak_end"), F.count(F.lit(1)).alias("weeks")
    )
    longest = F.max("weeks").over(Window.partitionBy(K))
    return runs.select(K, "streak_start", "streak_end", "weeks", (F.col("weeks") == longest).alias("is_longest"))


def training_load_ratio(sets: DataFrame) -> DataFrame:
    """Volume of the last seven days against the weekly average of the last four weeks.

    One row per athlete and training day. The windows run over calendar days, so days without
    training count as zero. The ratio is null until four weeks are on record, and without volume."""
    days = sets.groupBy(K, "date").agg(F.sum("volume").alias("volume"))
    by_day = Window.partitionBy(K).orderBy(F.unix_date("date"))
    last = lambda n: F.sum("volume").over(by_day.rangeBetween(1 - n, 0))
    first = F.min("date").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    ready = (F.datediff("date", "first_date") >= 27) & (F.col("volume_28d") > 0)
    rows = days.select(K, "date", last(7).alias("volume_7d"), last(28).alias("volume_28d"), first.alias("first_date"))
    return rows.select(K, "date", "volume_7d", "volume_28d", F.when(ready, F.col("volume_7d") / (F.col("volume_28d") / 4)).alias("load_ratio"))
