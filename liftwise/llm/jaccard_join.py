"""Groups of documents whose sets of word shingles are nearly equal.

Two sets that share most of their members share one among the first few of any fixed order. So
candidates have to agree in their first members under several orders before they are compared:
rarest first, smallest hash first and largest hash first. Sets that share too few members with all
others together to have a partner leave before that. Candidates also carry a short bit string each,
which tells most pairs apart that share a rare member but too few others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from liftwise.llm.bit_table import bit_table, in_table
from liftwise.llm.rolling import window_hashes, word_runs
from liftwise.llm.text import prepare_session, utf8
from liftwise.operators.components import connected_components

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The screen looks at members whose hash is in the lowest 3/10 of all values.
SCREENED = int(0.3 * 2**64)
PARITIES = 512

def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending hashes. Fewer than `size` words are one shingle."""
    begin = 0
    while begin < len(texts):
        end, held = begin, 0
        while end < len(texts) and (end == begin or held < 1 << 20):
            held += len(texts[end])
            end += 1
        raw = LOWER[np.frombuffer(b"\n".join(texts[begin:end]), np.uint8)]
        starts, _, words = word_runs(raw, IS_WORD)
        ends = np.cumsum(np.fromiter(map(len, texts[begin:end]), np.int64, end - begin) + 1)
        bounds = [0, *np.searchsorted(starts, ends).tolist()]
        windows = window_hashes(words, size)
        for a, b in zip(bounds, bounds[1:]):
            whole = windows[a : b - size + 1] if b - a >= size else window_hashes(words[a:b], max(1, b - a))
            yield np.unique(whole)
        begin = end


def parity_bits(members: np.ndarray) -> np.ndarray:
    """For each of `PARITIES` classes of hashes, whether the set has an odd number of them. Each member
    that only one of two sets has changes one bit, so sets differ in at least as many members as bits."""
    odd = np.bincount((members % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _missing(n, percent: int):
    """How many of `n` members a partner may lack."""
    return n - (n * percent + 99) // 100


def _sets(size: int):
    def describe(texts: pa.Array) -> pa.Array:
        ids, sizes, low = [], [], []
        for s in shingle_sets(utf8(texts), size):
            ids.append(xxh64_intdigest(s.tobytes()))
            sizes.append(len(s))
            low.append(s[: np.searchsorted(s, np.uint64(SCREENED))].view(np.int64))
        columns = [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(low, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["set", "n", "low"])

    return F.arrow_udf(describe, "set long, n long, low array<long>")


def _promising(size: int, percent: int, table):
    """The whole sets of those texts that share enough screened members with other sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = table.value
        for batch in batches:
            kept = []
            for s in shingle_sets(utf8(batch.column(0)), size):
                low = s[: np.searchsorted(s, np.uint64(SCREENED))]
                if len(s) and np.count_nonzero(in_table(low, shared)) >= len(low) - _missing(len(s), percent):
                    kept.append(s)
            ids = np.array([xxh64_intdigest(s.tobytes()) for s in kept], np.uint64)
            members = pa.array([s.view(np.int64) for s in kept], pa.list_(pa.int64()))
            bits = pa.array([parity_bits(s) for s in kept], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), members, bits], ["set", "members", "bits"])

    return keep


def rare_members(sets: DataFrame, percent: int) -> DataFrame:
    """The first members of each set, rarest first, as far as other sets have them too: rows of
    (`member`, `set`, `n`). Sets that begin with too many members of their own have no partner."""
    postings = sets.select("set", F.size("members").alias("n"), F.explode("members").alias("member"))
    counts = postings.groupBy("member").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = postings.join(counts, "member").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "member"))).alias("shared"))
    lacking = F.expr(f"n - (n * {percent} + 99) div 100")
    first = F.greatest(F.lit(0), lacking + 1 - (F.col("n") - F.size("shared"))).cast("int")
    return shared.select("set", "n", F.explode(F.slice("shared", 1, first)["member"]).alias("member"))


def _alike(percent: int):
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = []
        for column in (left, right):
            sides.append((column.values.to_numpy().view(np.uint64), column.offsets.to_numpy().tolist()))
        (a, a_at), (b, b_at) = sides
        result = np.zeros(len(left), bool)
        for r in range(len(left)):
            x, y = a[a_at[r] : a_at[r + 1]], b[b_at[r] : b_at[r + 1]]
            p, q = _missing(len(x), percent) + 1, _missing(len(y), percent) + 1
            if len(np.intersect1d(x[:p], y[:q], True)) and len(np.intersect1d(x[-p:], y[-q:], True)):
                both = len(np.intersect1d(x, y, True))
                result[r] = 100 * both >= percent * (len(x) + len(y) - both)
        return pa.array(result)

    return F.arrow_udf(compare, "boolean")


def _may_be_alike(percent: int) -> str:
    """Whether the sizes and bits of a set and a head leave room for enough common members."""
    differing = " + ".join(f"bit_count(bits[{i}] ^ head_bits[{i}])" for i in range(PARITIES // 64))
    sizes = f"100 * least(n, head_n) >= {percent} * greatest(n, head_n)"
    return f"{sizes} and {100 + percent} * ({differing}) <= {100 - percent} * (n + head_n)"


def group_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Group (`set`, `label`) of every set over links between sets whose intersection is at least
    `percent` of their union; sets without a link may be absent. `sets` has `set`, `members`, `bits`.

    Sets that share a rare member are compared with the first of them, then with the next 64, then
    with each other. In between, sets already connected are set aside, so that a group of like sets
    costs a few comparisons each and not one for each pair. Sets that stay apart are all compared.
    The number of Spark jobs therefore doesn't depend on the size of the largest group.
    """
    labels = sets.select("set", F.col("set").alias("label")).limit(0)
    open_ = rare_members(sets, percent).join(sets.select("set", "bits"), "set").withColumn("label", F.col("set")).checkpoint()
    for ahead in (1, 64, None):
        if not open_.limit(1).count():
            break
        first = open_
        if ahead:
            place = F.row_number().over(Window.partitionBy("member").orderBy("set"))
            first = open_.withColumn("place", place).where(F.col("place") <= ahead).drop("place").checkpoint()
        heads = first.select("member", *[F.col(c).alias(f"head_{c}") for c in ("set", "n", "label", "bits")])
        pairs = open_.join(heads, "member").where("`set` > head_set and label != head_label").where(_may_be_alike(percent))
        pairs = pairs.select("set", "label", "head_set", "head_label").distinct()
        members = pairs.join(sets.select("set", "members"), "set")
        members = members.join(sets.select(F.col("set").alias("head_set"), F.col("members").alias("head_members")), "head_set")
        links = members.where(_alike(percent)("members", "head_members")).select(F.col("label").alias("src"), F.col("head_label").alias("dst")).distinct().checkpoint()
        joined = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)
        joined = joined.where("node != label").select(F.col("node").alias("label"), F.col("label").alias("into")).checkpoint()
        into = lambda rows: rows.join(joined, "label", "left").withColumn("label", F.coalesce("into", "label")).drop("into")
        labels = into(labels).unionByName(joined.select(F.col("label").alias("set"), F.col("into").alias("label")))
        if ahead:
            last = first.groupBy("member").agg(F.max("set").alias("last"))
            rest = into(open_.join(last, "member").where("`set` > last").drop("last")).checkpoint()
            apart = rest.groupBy("member").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("member")
            open_ = rest.join(apart, "member", "left_semi").checkpoint()
    return labels


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's shingle set and the group of near-equal sets it belongs to.

    Returns per row `doc_id`, `n_shingles` and `component_id`: the smallest `doc_id` reachable over
    links, its own included. Shingles are distinct runs of `shingle` words, split at ASCII white
    space, with A to Z in lower case; a shorter text is one shingle. Texts that are null or without
    words have an empty set, are linked with nothing and keep their own id. Repeated rows stay, and
    other columns are left out. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    described = docs.select("doc_id", _sets(shingle)("text").alias("s")).select("doc_id", "s.*").checkpoint()
    by_member = described.select("set", F.explode("low").alias("member")).groupBy("member")
    shared = by_member.agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a != b")
    table = spark.sparkContext.broadcast(bit_table(shared, "member"))
    keep = docs.select("text").mapInArrow(_promising(shingle, percent, table), "set long, members array<long>, bits array<long>")
    sets = keep.groupBy("set").agg(F.first("members").alias("members"), F.first("bits").alias("bits")).checkpoint()
    ids = described.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first")).join(group_sets(sets, percent), "set", "left")
    ids = ids.withColumn("label", F.coalesce("label", "set"))
    smallest = ids.groupBy("label").agg(F.min("first").alias("component_id"))
    by_set = ids.join(smallest, "label").select("set", "component_id")
    return described.join(by_set, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
