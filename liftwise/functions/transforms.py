"""Column-adding steps as `DataFrame -> DataFrame` functions, for use with
`DataFrame.transform` on any frame that carries the named input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C
from liftwise.operators.prepare import category_of


def parse_times(raw: DataFrame, fmt: str = config.EXPORT_TIME_FORMAT) -> DataFrame:
    """Session start and end text parsed to TIMESTAMP_NTZ; text that does not parse is null."""
    return raw.withColumn("start_time", C.parse_export_time(F.col("start_time"), fmt)).withColumn(
        "end_time", C.parse_export_time(F.col("end_time"), fmt)
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """NaN and null measures become 0 and missing notes ''."""
    out = df
    for m in config.FILLED_MEASURES:
        if m in df.columns:
            zero = F.lit(0) if m == "reps" else F.lit(0.0)
            col = F.col(m) if m == "reps" else C.nan_to_null(F.col(m))
            out = out.withColumn(m, F.coalesce(col, zero))
    if "exercise_notes" in df.columns:
        out = out.withColumn("exercise_notes", F.coalesce(F.col("exercise_notes"), F.lit("")))
    return out


def with_volume(df: DataFrame) -> DataFrame:
    return df.withColumn("volume", F.col("weight_lbs") * F.col("reps"))


def with_duration(df: DataFrame) -> DataFrame:
    """Minutes from start to end (negative when the end is earlier)."""
    return df.withColumn("workout_duration", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")) / F.lit(60.0))


def with_calendar(df: DataFrame) -> DataFrame:
    """date, month (`yyyy-MM`), month_num and year of the session start."""
    st = F.col("start_time")
    return (
        df.withColumn("date", F.to_date(st))
        .withColumn("month", F.date_format(st, "yyyy-MM"))
        .withColumn("month_num", F.month(st))
        .withColumn("year", F.year(st))
    )


def with_quarter(df: DataFrame) -> DataFrame:
    return df.withColumn("quarter", C.quarter_label(F.month(F.col("start_time"))))


def with_period(df: DataFrame, split_month: int = config.SPLIT_MONTH) -> DataFrame:
    return df.withColumn("period", C.period_label(F.month(F.col("start_time")), split_month))


def with_category(df: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    return df.withColumn("category", category_of(F.col("exercise_title"), rules))


def with_1rm(df: DataFrame) -> DataFrame:
    return df.withColumn("estimated_1rm", C.one_rep_max(F.col("weight_lbs"), F.col("reps")))


def with_epley_1rm(df: DataFrame) -> DataFrame:
    return df.withColumn("epley_1rm", C.epley_one_rep_max(F.col("weight_lbs"), F.col("reps")))


def with_rep_range(df: DataFrame) -> DataFrame:
    return df.withColumn("rep_range", C.rep_range(F.col("reps")))


def with_slug(df: DataFrame) -> DataFrame:
    return df.withColumn("slug", C.slug(F.col("exercise_title")))
