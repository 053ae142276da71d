"""Prepare the sets once, keep them, and publish the dashboard's tables from what is kept.

A publication is one folder with the prepared sets and every table computed from them. It becomes
current by a single row in the log of commits, which also holds a checksum of the lines it came
from. A job that was cut short therefore leaves nothing that readers see, and publishing the same
lines again finds them done and changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.operators import documents, strength, summary, timeline
from liftwise.plans.inputs import Inputs
from liftwise.plans.jobs import write_prepared

DATASETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "overall_totals": summary.overall_totals,
    "time_analysis": timeline.time_analysis,
    "monthly_summary": timeline.monthly_summary,
    "big_three_progress": strength.big_three_progress,
    "category_stats": summary.category_stats,
    "top_exercises_per_category": summary.top_exercises_per_category,
    "exercise_details": documents.exercise_details,
    "training_dates": timeline.training_dates,
    "personal_records": strength.personal_records,
    "goal_progress": strength.goal_progress,
}


def checksum(*tables: DataFrame) -> str:
    """A checksum of the tables' rows that doesn't depend on their order."""
    parts = []
    for table in tables:
        row = table.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).alias("s")).first()
        parts.append(f"{row['n']}:{row['s']}")
    return " ".join(parts)


def _committed(inp: Inputs, root: str, lines: str) -> str | None:
    """Folder of the publication made from these lines, the first to be committed if there are more."""
    try:
        commits = inp.spark.read.parquet(os.path.join(root, "commits")).where(F.col("lines") == lines)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.min_by("folder", F.struct("committed_at", "folder")).alias("folder")).first()["folder"]


def publish_from_store(inp: Inputs, root: str, datasets: dict[str, Callable[[DataFrame], DataFrame]] = DATASETS) -> DataFrame:
    """Store the prepared sets below `root`, write every dataset from them as a table, and return
    the number of rows per dataset and athlete (`dataset`, `athlete_id`, `row_count`)."""
    lines = checksum(inp.set_log, inp.category_rules)
    folder = _committed(inp, root, lines)
    if folder is None:
        folder = f"publication-{uuid.uuid4().hex[:12]}"
        path = os.path.join(root, folder)
        sets = write_prepared(inp, os.path.join(path, "sets"))
        for name, compute in datasets.items():
            compute(sets).write.mode("errorifexists").parquet(os.path.join(path, name))
        commit = inp.spark.range(1).select(F.lit(lines).alias("lines"), F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"))
        commit.write.mode("append").parquet(os.path.join(root, "commits"))
    counts = None
    for name in datasets:
        rows = inp.spark.read.parquet(os.path.join(root, folder, name)).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(name).alias("dataset"), "athlete_id", "row_count")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def stored_sets(inp: Inputs, root: str) -> DataFrame:
    """The prepared sets of the latest publication below `root`, for further analyses. Filters on
    the year skip the other years' folders."""
    commits = inp.spark.read.parquet(os.path.join(root, "commits"))
    folder = commits.agg(F.max_by("folder", F.struct("committed_at", "folder")).alias("folder")).first()["folder"]
    return inp.spark.read.parquet(os.path.join(root, folder, "sets"))
