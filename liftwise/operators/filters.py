"""Row selections used by the dashboard and report views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_KEYS = ("month", "period", "quarter", "category", "exercise_title", "date", "title", "year", "athlete_id")


def slice_sets(sets: DataFrame, **keys) -> DataFrame:
    """Equality on each given key, or membership when the value is a list or tuple."""
    out = sets
    for k, v in keys.items():
        if k not in SLICE_KEYS:
            raise ValueError(f"cannot slice on {k!r}; expected one of {', '.join(SLICE_KEYS)}")
        out = out.where(F.col(k).isin(*v) if isinstance(v, (list, tuple, set)) else F.col(k) == v)
    return out


def date_window(sets: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Rows dated from `start` to `end` inclusive, or from `start` on when `end` is None."""
    d = F.col("date")
    lo = F.to_date(F.lit(start))
    return sets.where(d >= lo) if end is None else sets.where(d.between(lo, F.to_date(F.lit(end))))


def positive_values(sets: DataFrame, column: str) -> DataFrame:
    """Every value of `column` above 0, one row per set (repeats kept)."""
    return sets.where(F.col(column) > 0).select("athlete_id", F.col(column).alias("value"))
