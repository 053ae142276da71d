"""Stored tables whose rows belong to athletes and are replaced athlete by athlete.

A commit writes the rows of the athletes it concerns into a folder of its own, then the list of
those athletes, and at last one row into the commit log. Readers take each athlete's rows from the
latest commit that names the athlete, so all other rows stay where they are. A commit that stops
half-way is never seen, because its row in the log is missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.sources.sinks import write_tables

K = "athlete_id"
COMMIT = "_commit"


class VersionedTables:
    """The tables below `root`. Every commit writes all of them; each has an `athlete_id`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def commits(self) -> list[str]:
        """Names of all commits, oldest first."""
        try:
            log = self.spark.read.parquet(os.path.join(self.root, "commits"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r["name"] for r in log.collect())

    def _read(self, commits: list[str], *place: str) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.root, c, *place) for c in commits])

    def current(self, name: str, athletes: DataFrame | None = None) -> DataFrame | None:
        """Current rows of a table with the commit that wrote them, or None before the first commit.
        With `athletes`, only the rows of these."""
        commits = self.commits()
        if not commits:
            return None
        latest = self._read(commits, "athletes").groupBy(K).agg(F.max(COMMIT).alias(COMMIT))
        if athletes is not None:
            latest = latest.join(athletes.select(K), K, "left_semi")
        rows = self._read(commits, "tables", name)
        return rows.join(latest, [K, COMMIT], "left_semi").select(*rows.columns)

    def read(self, name: str, athletes: DataFrame | None = None) -> DataFrame | None:
        """Current rows of a table, or None before the first commit."""
        rows = self.current(name, athletes)
        return None if rows is None else rows.drop(COMMIT)

    def commit(self, athletes: DataFrame, tables: dict[str, DataFrame]) -> str:
        """Replace all rows of `athletes` by those in `tables`, and return the commit's name."""
        name = f"{len(self.commits()) + 1:08d}-{uuid.uuid4().hex[:12]}"
        folder = os.path.join(self.root, name)
        write_tables({t: df.withColumn(COMMIT, F.lit(name)) for t, df in tables.items()}, os.path.join(folder, "tables"))
        athletes.select(K).distinct().withColumn(COMMIT, F.lit(name)).write.parquet(os.path.join(folder, "athletes"))
        one_row = self.spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"))
        one_row.write.mode("append").parquet(os.path.join(self.root, "commits"))
        return name
