"""Turn raw export lines into the prepared set table that every analysis reads.

A line is valid when both session times parse as export time text and it names a
session title and an exercise. Valid lines keep repeats and overlapping files (the
deduplicated form is `merge.merge_exports`). NaN counts as null, missing measures
become 0 and missing notes ''. Derived columns are added with built-in expressions
only, so the whole preparation is one code-generated projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise import config
from liftwise.functions import columns as C

# Output columns of the prepared set table, in order.
PREPARED_COLUMNS = (
    "athlete_id", "file_id", "line_no", "row_ord", "title", "start_time", "end_time",
    "exercise_title", "exercise_notes", "set_index", "set_type", "weight_lbs", "reps",
    "distance_miles", "duration_seconds", "rpe", "date", "month", "year", "quarter",
    "period", "volume", "workout_duration", "category", "estimated_1rm",
)

REJECT_REASONS = (
    "bad_start_time",
    "bad_end_time",
    "missing_title",
    "missing_exercise_title",
)


def load_category_rules(rules: DataFrame) -> list[tuple[int, str, str]]:
    """All keyword rules in order. The table is fixed configuration that people maintain by
    hand, so its size doesn't follow the logs."""
    rows = rules.select("rule_id", "category", "keyword").orderBy("rule_id").collect()
    return [(int(r.rule_id), r.category, r.keyword) for r in rows]


def category_of(title: Column, rules: list[tuple[int, str, str]]) -> Column:
    """Category of the lowest rule whose keyword occurs in the lower-cased title,
    `Other` when none does (null titles included)."""
    return category_of_lowered(F.lower(title), rules)


def category_of_lowered(low: Column, rules: list[tuple[int, str, str]]) -> Column:
    return C.first_true([(low.contains(kw), F.lit(cat)) for _, cat, kw in rules], F.lit("Other"))


def rule_of(title: Column, rules: list[tuple[int, str, str]]) -> Column:
    """rule_id of the matching rule, null when none matches."""
    low = F.lower(title)
    return C.first_true([(low.contains(kw), F.lit(rid).cast("bigint")) for rid, _, kw in rules], F.lit(None).cast("bigint"))


def with_parsed_times(lines: DataFrame) -> DataFrame:
    """Add the session times as `start_ts` and `end_ts`, null where the text does not parse.

    They come out of an array of one element: a later filter on plain columns would make Spark parse
    every text once for the filter and again for the rows that pass it."""
    start, end = (C.parse_export_time(F.col(c)) for c in ("start_time", "end_time"))
    return lines.select("*", F.inline(F.array(F.struct(start.alias("start_ts"), end.alias("end_ts")))))


def reject_reason() -> Column:
    """First reason a parsed line is invalid, null when it is valid."""
    return C.first_true(
        [
            (F.col("start_ts").isNull(), F.lit("bad_start_time")),
            (F.col("end_ts").isNull(), F.lit("bad_end_time")),
            (F.col("title").isNull(), F.lit("missing_title")),
            (F.col("exercise_title").isNull(), F.lit("missing_exercise_title")),
        ],
        F.lit(None).cast("string"),
    )


def is_valid_line() -> Column:
    return (
        F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & F.col("title").isNotNull()
        & F.col("exercise_title").isNotNull()
    )


def quarantined_lines(set_log: DataFrame) -> DataFrame:
    """Invalid lines with the reason they were rejected."""
    return (
        with_parsed_times(set_log)
        .withColumn("reject_reason", reject_reason())
        .where(F.col("reject_reason").isNotNull())
        .drop("start_ts", "end_ts")
    )


def derive_columns(valid: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """Fill measures and add the calendar, volume, duration, category and 1RM columns
    to valid parsed lines (`start_ts`, `end_ts` present)."""
    # Out of an array, as in `with_parsed_times`: each title is lower-cased once and not for every rule.
    valid = valid.select("*", F.inline(F.array(F.struct(F.lower("exercise_title").alias("_lowered")))))
    st = F.col("start_ts")
    w = F.coalesce(C.nan_to_null(F.col("weight_lbs")), F.lit(0.0))
    r = F.coalesce(F.col("reps"), F.lit(0))
    month_num = F.month(st)
    return valid.select(
        "athlete_id",
        "file_id",
        "line_no",
        "title",
        st.alias("start_time"),
        F.col("end_ts").alias("end_time"),
        "exercise_title",
        F.coalesce(F.col("exercise_notes"), F.lit("")).alias("exercise_notes"),
        "set_index",
        "set_type",
        w.alias("weight_lbs"),
        r.alias("reps"),
        F.coalesce(C.nan_to_null(F.col("distance_miles")), F.lit(0.0)).alias("distance_miles"),
        F.coalesce(C.nan_to_null(F.col("duration_seconds")), F.lit(0.0)).alias("duration_seconds"),
        F.coalesce(C.nan_to_null(F.col("rpe")), F.lit(0.0)).alias("rpe"),
        F.to_date(st).alias("date"),
        F.date_format(st, "yyyy-MM").alias("month"),
        F.year(st).alias("year"),
        C.quarter_label(month_num).alias("quarter"),
        C.period_label(month_num).alias("period"),
        (w * r).alias("volume"),
        (F.timestamp_diff("SECOND", st, F.col("end_ts")) / F.lit(60.0)).alias("workout_duration"),
        category_of_lowered(F.col("_lowered"), rules).alias("category"),
        C.one_rep_max(w, r).alias("estimated_1rm"),
    )


def with_row_ord(sets: DataFrame) -> DataFrame:
    """Add `row_ord`: the 1-based position of each line within its athlete, ordered by
    (file_id, line_no).

    The position is split into the number of lines in the athlete's earlier files and
    the position inside the line's own file. The per-file count table is tiny, and the
    only window is partitioned by (athlete_id, file_id), so a heavy athlete spreads over
    as many tasks as it has files instead of landing in one task. Copies of one line
    (same file_id and line_no) are identical, so their relative order is immaterial.
    """
    per_file = sets.groupBy("athlete_id", "file_id").agg(F.count(F.lit(1)).alias("_file_lines"))
    by_file = Window.partitionBy("athlete_id").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "athlete_id",
        "file_id",
        F.coalesce(F.sum("_file_lines").over(by_file), F.lit(0)).alias("_file_offset"),
    )
    in_file = Window.partitionBy("athlete_id", "file_id").orderBy("line_no")
    positioned = sets.withColumn("_pos_in_file", F.row_number().over(in_file))
    return (
        positioned.join(offsets, ["athlete_id", "file_id"])
        .withColumn("row_ord", (F.col("_file_offset") + F.col("_pos_in_file")).cast("bigint"))
        .drop("_file_offset", "_pos_in_file")
    )


def prepare_sets(set_log: DataFrame, rules: DataFrame | list, with_ord: bool = False) -> DataFrame:
    """The prepared set table: one row per valid line, repeats kept.

    `row_ord` is added only when `with_ord` is set; analyses that need a file-order
    tie-break use (file_id, line_no), which orders rows identically without a window.
    """
    rule_list = rules if isinstance(rules, list) else load_category_rules(rules)
    valid = with_parsed_times(set_log).where(is_valid_line())
    sets = derive_columns(valid, rule_list)
    if with_ord:
        return with_row_ord(sets).select(*PREPARED_COLUMNS)
    return sets


def file_order_key(descending: bool = False) -> Column:
    """Struct that orders rows as `row_ord` does."""
    if descending:
        return F.struct((-F.col("file_id")).alias("f"), (-F.col("line_no")).alias("l"))
    return F.struct(F.col("file_id").alias("f"), F.col("line_no").alias("l"))
