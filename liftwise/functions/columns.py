"""Column expressions shared by the operators; all are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftwise import config


def ratio(num: Column, den: Column) -> Column:
    """`num / den`, or 0 when `den` is not positive (a guarded division)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def pct_change(new: Column, old: Column) -> Column:
    """Percentage change from `old` to `new`, 0 when `old` is not positive."""
    return ratio(new - old, old) * 100.0


def safe_div(num: Column, den: Column) -> Column:
    """`num / den`, null when `den` is 0 or null."""
    return F.try_divide(num, den)


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing: turn it into null."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_export_time(text: Column, fmt: str = config.EXPORT_TIME_FORMAT) -> Column:
    """Parse export time text to TIMESTAMP_NTZ; text that does not parse gives null.

    The text is read as a time in UTC and counted from the epoch, so the result never depends on
    the session time zone and each text is parsed only once.
    """
    at = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(at), F.lit("1970-01-01").cast("timestamp_ntz"))


def one_rep_max(weight: Column, reps: Column) -> Column:
    """Estimated one-rep max: 0 without weight or reps, the weight for a single,
    Epley above 10 reps, else Brzycki (double arithmetic in the usual order)."""
    r = reps.cast("double")
    return (
        F.when((weight == 0) | (reps == 0), F.lit(0.0))
        .when(reps == 1, weight)
        .when(reps > 10, weight * (F.lit(1.0) + r / F.lit(30.0)))
        .otherwise(weight / (F.lit(1.0278) - F.lit(0.0278) * r))
    )


def epley_one_rep_max(weight: Column, reps: Column) -> Column:
    """Epley estimate with the same guards as `one_rep_max`."""
    r = reps.cast("double")
    return (
        F.when((weight == 0) | (reps == 0), F.lit(0.0))
        .when(reps == 1, weight)
        .otherwise(weight * (F.lit(1.0) + r / F.lit(30.0)))
    )


def rep_range(reps: Column) -> Column:
    """Heavy, moderate or high rep range label."""
    expr = None
    for bound, label in config.REP_RANGES:
        expr = F.when(reps <= bound, F.lit(label)) if expr is None else expr.when(reps <= bound, F.lit(label))
    return expr.otherwise(F.lit(config.REP_RANGE_TOP))


def quarter_label(month_num: Column) -> Column:
    """`Q1`..`Q4` of a month number, without the year."""
    return F.concat(F.lit("Q"), ((month_num - 1) / 3 + 1).cast("int").cast("string"))


def period_label(month_num: Column, split_month: int = config.SPLIT_MONTH) -> Column:
    """`Q1` up to the split month, else `Later`."""
    return F.when(month_num <= split_month, F.lit(config.PERIODS[0])).otherwise(F.lit(config.PERIODS[1]))


def slug(title: Column) -> Column:
    """File-safe slug of an exercise title: lower-case; ` (` becomes `_`; parentheses go;
    space, `/` and `-` become `_`; commas and quotes go."""
    s = F.lower(title)
    s = F.replace(s, F.lit(" ("), F.lit("_"))
    s = F.regexp_replace(s, r"[()]", "")
    s = F.regexp_replace(s, r"[ /\-]", "_")
    return F.regexp_replace(s, "[,'\"]", "")


def contains_ci(title: Column, word: str) -> Column:
    """Case-insensitive substring test; null never matches."""
    return F.coalesce(F.lower(title).contains(word.lower()), F.lit(False))


def big_three_match(title: Column, word: str, excluded: Iterable[str]) -> Column:
    """The title contains `word` and none of `excluded`, ignoring case."""
    cond = contains_ci(title, word)
    for x in excluded:
        cond = cond & ~contains_ci(title, x)
    return cond


def lift_tags(title: Column, lifts: Sequence[tuple[str, Column]]) -> Column:
    """Array of the lift names whose predicate holds; a set can carry several."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in lifts]))


def big_three_tags(title: Column) -> Column:
    return lift_tags(title, [(name, big_three_match(title, w, ex)) for name, w, ex in config.BIG_THREE])


def family_tags(title: Column, families: Sequence[str] = config.LIFT_FAMILIES) -> Column:
    return lift_tags(title, [(name, contains_ci(title, name)) for name in families])


def first_true(pairs: Sequence[tuple[Column, Column]], default: Column) -> Column:
    """CASE WHEN chain: the value of the first condition that holds."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def line_block(line: Column) -> Column:
    """The block of 64 line numbers that a line belongs to."""
    return F.shiftright(line, 6)


def line_bits(line: Column) -> Column:
    """Aggregate: the different lines of one block as a bit each; null without line numbers.
    `bit_count` gives their number, and `bit_or` joins the bits of several groups."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), line.bitwiseAND(63).cast("int")))


def round_half_even(c: Column, scale: int = 0) -> Column:
    return F.bround(c, scale)
