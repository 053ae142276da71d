"""Refresh stored per-athlete results after new export files land.

Every per-athlete dataset depends only on that athlete's sets, so after new lines land only the
athletes who own them are recomputed, from all of their lines. Everybody else's rows stay as stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.operators import documents, summary
from liftwise.operators.prepare import prepare_sets
from liftwise.sources.versioned import COMMIT, K, VersionedTables


def per_athlete_datasets(sets: DataFrame) -> dict[str, DataFrame]:
    """What the dashboard shows of an athlete: its datasets, and the pages of categories and exercises."""
    tables = {name: df for name, (df, _) in documents.dashboard_datasets(sets).items()}
    return tables | {
        "top_exercises_per_category": summary.top_exercises_per_category(sets),
        "exercise_details": documents.exercise_details(sets),
    }


def store_results(store: VersionedTables, set_log: DataFrame, rules: list) -> str:
    """Compute every dataset for the athletes in `set_log` and store them in place of their earlier
    rows. The lines are prepared once and read back, so that no dataset parses them again."""
    path = os.path.join(store.root, "prepared", uuid.uuid4().hex[:12])
    prepare_sets(set_log, rules).repartitionByRange(K, "start_time").write.parquet(path)
    return store.commit(set_log.select(K), per_athlete_datasets(store.spark.read.parquet(path)))


def refresh_changed_athletes(store: VersionedTables, set_log: DataFrame, new_lines: DataFrame, rules: list) -> DataFrame:
    """Recompute the stored results of the athletes who own `new_lines`; `set_log` has all lines, the
    new ones included. Returns (dataset, replaced_rows, total_rows)."""
    changed = set_log.join(new_lines.select(K).distinct(), K, "left_semi").select(*set_log.columns)
    commit = store_results(store, changed, rules)
    inventory = None
    for name in per_athlete_datasets(prepare_sets(set_log.limit(0), rules)):
        counts = store.current(name).agg(F.count_if(F.col(COMMIT) == commit).alias("replaced_rows"), F.count(F.lit(1)).alias("total_rows"))
        row = counts.select(F.lit(name).alias("dataset"), "replaced_rows", "total_rows")
        inventory = row if inventory is None else inventory.unionByName(row)
    return inventory
