"""Deduplicate overlapping exports: each session is taken from its newest export file.

Athletes export their history repeatedly, so one session appears in several files and
a later file may carry edited sets. A session is (athlete_id, title, start_time). Its
lines come from one file only: the latest `exported_at`, then the greatest file name,
then the greatest file_id. A line landed twice (same file_id and line_no) is kept once;
identical sets on different lines are all kept.

`merge_exports` applies this rule to a stored table incrementally: only the athletes that
the new lines belong to are recomputed and rewritten, and the result does not depend on
the order in which files arrive, nor does merging a file twice change anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.operators.prepare import (
    PREPARED_COLUMNS,
    derive_columns,
    is_valid_line,
    reject_reason,
    with_parsed_times,
    with_row_ord,
)
from liftwise.sources.sinks import write_parquet
from liftwise.sources.versioned import VersionedTables

SESSION_KEY = ("athlete_id", "title", "start_time")

# Columns of the published deduplicated table, in order.
MERGED_COLUMNS = (
    "athlete_id", "file_id", "line_no", "row_ord", "title", "start_time", "end_time", "exercise_title",
    "exercise_notes", "set_index", "set_type", "weight_lbs", "reps", "date", "month", "year", "quarter", "period",
    "volume", "workout_duration", "category", "estimated_1rm",
)


def with_file_rank(sets: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attach the ordering key of each line's file: (exported_at, file_name, file_id)."""
    files = export_files.select("file_id", F.col("exported_at").alias("_exp"), F.col("file_name").alias("_fname"))
    joined = sets.join(files, "file_id", "left")
    return joined.withColumn("_file_rank", F.struct("_exp", "_fname", "file_id")).drop("_exp", "_fname")


def newest_file_lines(ranked: DataFrame) -> DataFrame:
    """Keep each session's lines from its newest file, and each line once. With the newest file's lines
    first and in order, both show in one pass: a line stays if it is of the first line's file and
    not a copy of the line before it. So the lines are parsed, shuffled and sorted once."""
    known = ranked.where(" and ".join(f"{c} is not null" for c in SESSION_KEY))
    newest_first = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("_file_rank"), "line_no")
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = known.select(
        "*", F.first("_file_rank").over(so_far).alias("_winner"), F.row_number().over(newest_first).alias("_place"),
        F.lag("line_no").over(newest_first).alias("_line_before"),
    )
    is_copy = (F.col("_place") > 1) & F.col("line_no").eqNullSafe(F.col("_line_before"))
    return placed.where(F.col("_file_rank").eqNullSafe(F.col("_winner")) & ~is_copy).select(*ranked.columns)


def dedupe_sets(sets: DataFrame, export_files: DataFrame, path: str) -> DataFrame:
    """Prepared sets (without row_ord) reduced to newest-file sessions, with row_ord
    recomputed over the kept rows. Numbering needs these twice, so they are kept at `path`."""
    kept = newest_file_lines(with_file_rank(sets, export_files)).drop("_file_rank")
    return with_row_ord(sets.sparkSession.read.parquet(write_parquet(kept, path)))


def valid_sets(set_log: DataFrame, rules: list) -> DataFrame:
    return derive_columns(with_parsed_times(set_log).where(is_valid_line()), rules)


def merge_exports(store: VersionedTables, new_lines: DataFrame, export_files: DataFrame, rules: list) -> DataFrame:
    """Upsert raw export lines into the tables of `store` and return the whole current set table.

    `sets` holds each session's lines from its newest file, `quarantine` the invalid lines with
    their reason, and `merged_files` the files seen. Only the athletes in `new_lines` are read and
    written: from their stored rows and the new lines together. All three tables change in one
    commit and keep a line or file once, so merging a file again changes none of them.
    """
    athletes = new_lines.select("athlete_id").distinct()

    def with_stored(name: str, new: DataFrame) -> DataFrame:
        stored = store.read(name, athletes)
        return new if stored is None else stored.unionByName(new)

    parsed = with_parsed_times(new_lines)
    invalid = parsed.where(~is_valid_line()).withColumn("reject_reason", reject_reason()).drop("start_ts", "end_ts")
    stored_columns = [c for c in PREPARED_COLUMNS if c != "row_ord"]
    new_sets = derive_columns(parsed.where(is_valid_line()), rules).select(*stored_columns)
    old_sets = store.read("sets", athletes)
    candidates = new_sets if old_sets is None else old_sets.select(*stored_columns).unionByName(new_sets)
    sets = dedupe_sets(candidates, export_files, os.path.join(store.root, "kept", uuid.uuid4().hex[:12])).select(*PREPARED_COLUMNS)
    store.commit(athletes, {
        "sets": sets,
        "quarantine": with_stored("quarantine", invalid).dropDuplicates(["file_id", "line_no"]),
        "merged_files": with_stored("merged_files", new_lines.select("athlete_id", "file_id")).distinct(),
    })
    return store.read("sets")
