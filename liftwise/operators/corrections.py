"""Changes between exports, and weights that were typed wrongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions import columns as C
from liftwise.operators.merge import SESSION_KEY, with_file_rank
from liftwise.operators.summary import K

# A weight counts as typed ten times too heavy from this many sets of an exercise on.
FEWEST_SETS = 5


def export_change_log(sets: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every set that an athlete added, removed or edited between two exports of a session.

    Each file that holds a session is compared with the next newer one that holds it. A set is
    known by its exercise and its number among that exercise's lines. Every set joins the
    comparisons of its file with the file before and the file after, which then meet in one
    grouping; sets that are equal on both sides leave there."""
    lines = with_file_rank(sets, export_files).dropDuplicates(["file_id", "line_no"])
    holds = lines.select(*SESSION_KEY, "file_id", "_file_rank").distinct()
    by_age = Window.partitionBy(*SESSION_KEY).orderBy("_file_rank")
    pairs = holds.select(*SESSION_KEY, "file_id", F.lag("file_id").over(by_age).alias("older"), F.lead("file_id").over(by_age).alias("newer"))
    pairs = pairs.where("older is not null or newer is not null")
    number = F.row_number().over(Window.partitionBy("file_id", *SESSION_KEY, "exercise_title").orderBy("line_no")).cast("long")
    this = F.struct("weight_lbs", "reps")
    none = F.lit(None)
    sides = F.array(
        F.when(F.col("newer").isNotNull(), F.struct(F.col("file_id").alias("old_file_id"), F.col("newer").alias("new_file_id"), this.alias("old"), none.cast("struct<weight_lbs:double,reps:int>").alias("new"))),
        F.when(F.col("older").isNotNull(), F.struct(F.col("older").alias("old_file_id"), F.col("file_id").alias("new_file_id"), none.cast("struct<weight_lbs:double,reps:int>").alias("old"), this.alias("new"))),
    )
    compared = lines.withColumn("set_no", number).join(pairs, [*SESSION_KEY, "file_id"]).select(*SESSION_KEY, "exercise_title", "set_no", F.inline(F.array_compact(sides)))
    side = lambda s: [F.max(f"{s}.weight_lbs").alias(f"{s}_weight"), F.max(f"{s}.reps").alias(f"{s}_reps")]
    both = compared.groupBy(*SESSION_KEY, "exercise_title", "set_no", "old_file_id", "new_file_id").agg(*side("old"), *side("new"))
    change = C.first_true(
        [
            (F.col("old_weight").isNull(), F.lit("added")),
            (F.col("new_weight").isNull(), F.lit("removed")),
            ((F.col("old_weight") != F.col("new_weight")) | (F.col("old_reps") != F.col("new_reps")), F.lit("edited")),
        ],
        F.lit(None).cast("string"),
    )
    return both.withColumn("change", change).where("change is not null").select(
        *SESSION_KEY, "exercise_title", "set_no", "change", "old_file_id", "new_file_id", "old_weight", "new_weight", "old_reps", "new_reps"
    )


def typical_weights(sets: DataFrame) -> DataFrame:
    """Exact median size of the weights other than 0 per athlete and exercise, with their number.

    Equal sizes are counted first and the counts ranked, so that no group's rows are gathered: a
    window sees one row per different weight."""
    key = [K, "exercise_title"]
    sizes = sets.where("weight_lbs != 0").groupBy(*key, F.abs("weight_lbs").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("size"))
    ranked = sizes.select(*key, "size", "n", upto.alias("upto"), F.sum("n").over(Window.partitionBy(*key)).alias("sets"))
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    at = lambda place: F.max(F.when(holds(place), F.col("size")))
    low, high = F.floor((F.col("sets") + 1) / 2), F.floor(F.col("sets") / 2) + 1
    return ranked.groupBy(*key, "sets").agg(((at(low) + at(high)) / 2).alias("typical_weight"))


def repaired_sets(sets: DataFrame) -> DataFrame:
    """All sets with weights typed ten times too heavy divided by ten.

    A weight is a typo if its exercise has enough weighted sets and a tenth of it is nearer, in
    proportion, to the athlete's typical weight. `typed_weight_lbs` keeps what was typed; volume and
    estimated one-rep max follow the corrected weight."""
    typical = typical_weights(sets)
    too_heavy = (F.col("sets") >= FEWEST_SETS) & (F.abs("weight_lbs") > F.col("typical_weight") * F.sqrt(F.lit(10.0)))
    weight, reps = F.col("weight_lbs"), F.col("reps")
    return (
        sets.join(typical, [K, "exercise_title"], "left")
        .withColumn("typed_weight_lbs", weight)
        .withColumn("is_typo", F.coalesce(too_heavy, F.lit(False)))
        .drop("sets")
        .withColumn("weight_lbs", F.when(F.col("is_typo"), weight / 10).otherwise(weight))
        .withColumns({"volume": weight * reps, "estimated_1rm": C.one_rep_max(weight, reps)})
    )


def weight_typos(repaired: DataFrame) -> DataFrame:
    """The corrected sets, with the exercise's record before and after all corrections."""
    key = [K, "exercise_title"]
    weighted = repaired.where("typed_weight_lbs != 0")
    records = weighted.groupBy(*key).agg(
        F.max("typed_weight_lbs").alias("record_before"), F.max("weight_lbs").alias("record_after"), F.max("is_typo").alias("any_typo")
    )
    return weighted.where("is_typo").join(records.where("any_typo"), key).select(
        "file_id", "line_no", K, "exercise_title", F.col("typed_weight_lbs").alias("weight_lbs"), "typical_weight",
        F.col("weight_lbs").alias("corrected_weight"), "record_before", "record_after",
    )


def name_key(title: Column) -> Column:
    """What remains of an exercise name in lower case without white space, punctuation and signs."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{M}\p{N}]", "")


def unified_names(set_log: DataFrame) -> DataFrame:
    """A common name for all spellings that differ only in case, spacing or punctuation.

    The spelling with the most lines names its group, the first in binary order on ties. A line
    landed twice counts once. A name without letters or digits stands alone."""
    line = F.col("line_no")
    blocks = set_log.where("exercise_title is not null").groupBy("exercise_title", "file_id", C.line_block(line).alias("block")).agg(C.line_bits(line).alias("bits"))
    names = blocks.groupBy("exercise_title").agg(F.sum(F.coalesce(F.bit_count("bits"), F.lit(1))).alias("lines"))
    key = name_key(F.col("exercise_title"))
    keyed = names.withColumn("key", F.when(key == "", F.concat(F.lit(" "), "exercise_title")).otherwise(key))
    groups = keyed.groupBy("key").agg(
        F.min_by("exercise_title", F.struct(-F.col("lines"), F.col("exercise_title"))).alias("unified_title"), F.count(F.lit(1)).alias("spellings")
    )
    return keyed.join(groups, "key").select("exercise_title", "unified_title", "lines", "spellings")


def with_unified_names(sets: DataFrame, names: DataFrame) -> DataFrame:
    """The sets under their exercises' common names; names that the table lacks stay."""
    known = names.select("exercise_title", "unified_title")
    return sets.join(known, "exercise_title", "left").withColumn("exercise_title", F.coalesce("unified_title", "exercise_title")).drop("unified_title")
