"""Lazy access to the landed tables of one folder and the prepared set table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators.merge import newest_file_lines, with_file_rank
from liftwise.operators.prepare import load_category_rules, prepare_sets
from liftwise.sources import tables


class Inputs:
    """The tables below `base_dir`, read once per job; every DataFrame stays lazy."""

    def __init__(self, spark: SparkSession, base_dir: str, dedupe: bool = False):
        """With `dedupe`, `sets` keeps each session only from its newest export file
        (overlapping exports otherwise count their sessions once per file)."""
        self.spark = spark
        self.base_dir = base_dir
        self.dedupe = dedupe

    @cached_property
    def set_log(self) -> DataFrame:
        return tables.read_set_log(self.spark, self.base_dir)

    @cached_property
    def export_files(self) -> DataFrame:
        return tables.read_export_files(self.spark, self.base_dir)

    @cached_property
    def athletes(self) -> DataFrame:
        return tables.read_athletes(self.spark, self.base_dir)

    @cached_property
    def category_rules(self) -> DataFrame:
        return tables.read_category_rules(self.spark, self.base_dir)

    @cached_property
    def exercise_labels(self) -> DataFrame:
        return tables.read_exercise_labels(self.spark, self.base_dir)

    @cached_property
    def rules(self) -> list[tuple[int, str, str]]:
        return load_category_rules(self.category_rules)

    @cached_property
    def sets(self) -> DataFrame:
        """Prepared sets without `row_ord` (ties break on file_id, line_no)."""
        sets = prepare_sets(self.set_log, self.rules)
        if self.dedupe:
            sets = newest_file_lines(with_file_rank(sets, self.export_files)).drop("_file_rank")
        return sets

    @cached_property
    def uncategorised_sets(self) -> DataFrame:
        """Prepared sets without the category rules (every category `Other`), for views
        that never look at categories and so need not read the rule table."""
        return prepare_sets(self.set_log, [])

    @cached_property
    def sets_with_ord(self) -> DataFrame:
        return prepare_sets(self.set_log, self.rules, with_ord=True)
