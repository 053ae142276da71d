"""Read raw CSV exports as the phone app writes them into the line table's shape.

An export has a header and one row per set; notes may hold commas, quotes and line
breaks, so files are parsed with `multiLine` (each file is then read by one task,
which also keeps its lines in order). Columns are bound by header name and cast to
the fixed types; text that does not convert (such as `NA`) becomes null.
`read_export_folder` binds every file by its own header, `read_exports` all by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.session import ship_package
from liftwise.sources.tables import SET_LOG_SCHEMA

EXPORT_COLUMNS = (
    "title", "start_time", "end_time", "description", "exercise_title", "superset_id", "exercise_notes", "set_index",
    "set_type", "weight_lbs", "reps", "distance_miles", "duration_seconds", "rpe",
)


def read_exports(spark: SparkSession, path: str, athlete_id: int | None = None, glob: str = "*.csv") -> DataFrame:
    """Every export file below `path` whose name matches `glob`, all with one header
    layout, as set_log lines. The athlete comes from `athlete_id`, or from an
    `athlete_id=<id>` folder level, which Spark discovers as a partition column."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("pathGlobFilter", glob)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("_mtime"))
    )
    return to_lines(raw, athlete_id)


# What is known of a line's file, and how many columns a file may have, unknown ones included.
FILE_COLUMNS = ("_path", "_mtime", "athlete_id")
MOST_COLUMNS = 40


def _bind_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bind rows to columns by their own file's header. They come as path, modification time and
    athlete of the file, then the text of each column. As one task reads a whole file in order, the
    first row of a file is its header; it leaves."""
    current, header = None, []
    for batch in batches:
        files, begin = batch.column(0), 0
        while begin < batch.num_rows:
            # Rows of one file lie together, so the run ends where the name differs.
            file = files[begin].as_py()
            differs = pc.index(pc.not_equal(files.slice(begin), file), True).as_py()
            end = batch.num_rows if differs < 0 else begin + differs
            if file != current:
                current = file
                header = [(batch.column(i)[begin].as_py() or "").strip("\ufeff ") for i in range(len(FILE_COLUMNS), batch.num_columns)]
                begin += 1
            rows = batch.slice(begin, end - begin)
            columns = [rows.column(len(FILE_COLUMNS) + header.index(c)) if c in header else pa.nulls(rows.num_rows, pa.string()) for c in EXPORT_COLUMNS]
            if rows.num_rows:
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(FILE_COLUMNS)], *columns], [*FILE_COLUMNS, *EXPORT_COLUMNS])
            begin = end


def read_export_folder(spark: SparkSession, path: str, athlete_id: int | None = None, glob: str = "*.csv") -> DataFrame:
    """Every export below `path`, whatever its column order or set of columns, in one scan.

    The athlete comes from `athlete_id`, or from an `athlete_id=<id>` folder level, so that the
    folders of all athletes load at once. Columns that a file lacks are null, like empty fields;
    unknown columns are left out; files with only a header give no lines. Neither lists of files nor
    a shuffle is needed to tell the headers apart."""
    ship_package(spark)
    texts = [f"c{i}" for i in range(MOST_COLUMNS)]
    owner = "" if athlete_id is not None else ", athlete_id bigint"
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in texts) + owner)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("basePath", path)
        .option("pathGlobFilter", glob)
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("_mtime"),
            (F.lit(athlete_id).cast("bigint") if athlete_id is not None else F.col("athlete_id")).alias("athlete_id"), *texts,
        )
    )
    schema = "_path string, _mtime timestamp, athlete_id bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    bound = raw.mapInArrow(_bind_headers, schema)
    return to_lines(bound.select(*FILE_COLUMNS, *[F.nullif(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS]))


def to_lines(raw: DataFrame, athlete_id: int | None = None) -> DataFrame:
    """Bind a raw CSV frame (string columns plus `_path`, `_mtime`) to set_log's schema.

    file_id is a 64-bit hash of the file path; line_no is the row's position in its
    file, from an id taken at the scan, where one task reads the whole file in order.
    """
    present = set(raw.columns)
    with_pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    line_no = F.row_number().over(Window.partitionBy("_path").orderBy("_pos")).cast("bigint")
    if athlete_id is not None:
        athlete = F.lit(athlete_id).cast("bigint")
    elif "athlete_id" in present:
        athlete = F.col("athlete_id").cast("bigint")
    else:
        raise ValueError("give athlete_id or store exports below athlete_id=<id> folders")
    cols = []
    for f in SET_LOG_SCHEMA.fields:
        if f.name == "file_id":
            cols.append(F.xxhash64("_path").alias("file_id"))
        elif f.name == "line_no":
            cols.append(line_no.alias("line_no"))
        elif f.name == "athlete_id":
            cols.append(athlete.alias("athlete_id"))
        elif f.name == "landed_at":
            cols.append(F.col("_mtime").cast("timestamp_ntz").alias("landed_at"))
        elif f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string" else F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return with_pos.select(*cols, F.col("_path").alias("file_path"))


def with_provenance(lines: DataFrame) -> DataFrame:
    """File name (URL-decoded from the scan metadata) and its text before the first dot."""
    name = F.url_decode(F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.withColumn("file_source", name).withColumn("file_date", F.substring_index(name, ".", 1))


def union_exports(*frames: DataFrame) -> DataFrame:
    """UNION ALL of line frames aligned by column name (layouts may differ)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
