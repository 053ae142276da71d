"""Health of landed export files: line counts, invalid and repeated lines, and groups
of files that overlap through shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import columns as C
from liftwise.operators.components import connected_components
from liftwise.operators.prepare import is_valid_line, with_parsed_times


def export_quality_report(set_log: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per landed file: lines, invalid and repeated lines, sessions and a health status.

    The lines of a session that can only be valid or invalid together are counted together, in blocks
    of line numbers, before any time is parsed."""
    line = F.col("line_no")
    named = F.when(F.col("exercise_title").isNotNull(), F.lit("")).alias("exercise_title")
    groups = set_log.groupBy("file_id", "title", "start_time", "end_time", named, C.line_block(line).alias("block")).agg(
        F.count(F.lit(1)).alias("lines"), C.line_bits(line).alias("bits")
    )
    distinct = groups.groupBy("file_id", "block").agg(F.bit_or("bits").alias("bits")).groupBy("file_id").agg(F.sum(F.bit_count("bits")).alias("_distinct_lines"))
    sessions = groups.groupBy("file_id", "title", "start_time", "end_time", "exercise_title").agg(F.sum("lines").alias("lines"))
    checked = with_parsed_times(sessions).withColumn("_valid", is_valid_line())
    valid = F.col("_valid")
    per_file = checked.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(~valid, F.col("lines")).otherwise(F.lit(0))).alias("invalid_lines"),
        F.count_distinct(F.when(valid, F.struct("title", "start_time"))).alias("sessions"),
        F.min(F.when(valid, F.col("start_ts"))).alias("first_start"),
        F.max(F.when(valid, F.col("start_ts"))).alias("last_start"),
    ).join(distinct, "file_id")
    f = export_files.select("file_id", "athlete_id", "file_name").join(per_file, "file_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0))
    bad = F.coalesce(F.col("invalid_lines"), F.lit(0))
    rep = n - F.coalesce(F.col("_distinct_lines"), F.lit(0))
    status = (
        F.when(n == 0, "empty").when(bad == n, "invalid").when((bad > 0) | (rep > 0), "has_errors").otherwise("ok")
    )
    return f.select(
        "file_id", "athlete_id", "file_name", n.alias("lines"), bad.alias("invalid_lines"), rep.alias("repeated_lines"),
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"), "first_start", "last_start", status.alias("status"),
    )


def session_links(set_log: DataFrame) -> DataFrame:
    """Edges between files of one athlete that share a session (same title and start
    time text). Each file links to the smallest file of each session it holds, which
    keeps the components while the edge count stays linear in the memberships."""
    members = (
        set_log.where(F.col("start_time").isNotNull() & (F.col("start_time") != "") & F.col("title").isNotNull())
        .select("athlete_id", "title", "start_time", "file_id")
        .distinct()
    )
    hub = members.groupBy("athlete_id", "title", "start_time").agg(F.min("file_id").alias("hub"))
    return (
        members.join(hub, ["athlete_id", "title", "start_time"])
        .where(F.col("file_id") != F.col("hub"))
        .select(F.col("file_id").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def export_overlap_groups(set_log: DataFrame, export_files: DataFrame) -> DataFrame:
    """Groups of each athlete's export files that share sessions, transitively."""
    nodes = export_files.select(F.col("file_id").alias("node"))
    comp = connected_components(nodes, session_links(set_log))
    groups = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_files"))
    return (
        export_files.select("file_id", "athlete_id")
        .join(comp.withColumnRenamed("node", "file_id"), "file_id")
        .join(groups, "label")
        .select("file_id", "athlete_id", F.col("label").alias("group_id"), "group_files")
    )
