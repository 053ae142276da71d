"""A manifest of a dataset as hash trees, with a proof for every row.

Each group of rows has a tree, and the groups' roots have one above them. A row's proof holds the
digests beside its path to the root: whoever has the row, the proof and the root can tell whether
the row was altered. At every level, nodes are joined with the nodes at their siblings' computed
positions; the first node of each run then emits the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.llm.text import prepare_session

STEPS = "array<struct<before: binary, after: binary>>"
# Up to this many trees, what is known of each is sent to all tasks: less than 1 MB.
BROADCAST_TREES = 10_000
# A level with no more nodes than this is worked on by one task, without shuffles.
ONE_TASK = 50_000


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes before it; null is `-`."""
    coded = [F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*coded), 256)


def with_position(rows: DataFrame, *order: str) -> DataFrame:
    """The rows in order, with their `position` from 0. Sorting spreads them over all tasks; only
    the number of rows in each partition is gathered."""
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    counts = {r["part"]: r["rows"] for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    before, total = {}, 0
    for p in sorted(counts):
        before[p], total = total, total + counts[p]
    offsets = F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(before, default=0) + 1)])
    inside = F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("position", F.get(offsets, part.cast("int")) + inside).drop("_at")


def sibling_positions(position: Column, fanout: int) -> Column:
    """Positions of the other nodes in a node's run."""
    if fanout == 2:
        return F.array(position.bitwiseXOR(F.lit(1)))
    slot = position % fanout
    return F.array(*[position - slot + (slot + shift) % fanout for shift in range(1, fanout)])


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, d: F.concat(all_, d))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """The nodes (`tree`, `position`, `digest`), each with the digests `before` and `after` it in
    its run, as bytes."""
    asked = nodes.select("tree", "position", F.explode(sibling_positions(F.col("position"), fanout)).alias("sibling"))
    others = nodes.select("tree", F.col("position").alias("sibling"), F.unhex("digest").alias("digest"))
    run = asked.join(others, ["tree", "sibling"]).groupBy("tree", "position").agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
    side = lambda test: _joined(F.filter("run", test)["digest"])
    beside = run.select(
        "tree", "position",
        side(lambda s: s["sibling"] < F.col("position")).alias("before"),
        side(lambda s: s["sibling"] > F.col("position")).alias("after"),
    )
    return nodes.join(beside, ["tree", "position"], "left").withColumns({c: F.coalesce(c, F.lit(b"")) for c in ("before", "after")})


def climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over leaves (`tree`, `position`, `size`, `digest`), `size` being the tree's number
    of leaves. Returns all levels with their siblings, leaves first, and the roots (`tree`, `digest`)."""
    levels, level, roots = [], leaves, leaves.where("size = 1").select("tree", "digest")
    while True:
        nodes = with_siblings(level, fanout).checkpoint()
        levels.append(nodes)
        parents = nodes.where((F.col("size") > 1) & (F.col("position") % fanout == 0)).select(
            "tree",
            F.floor(F.col("position") / fanout).alias("position"),
            F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.concat(_hex(F.col("before")), "digest", _hex(F.col("after"))), 256).alias("digest"),
        )
        roots = roots.unionByName(parents.where("size = 1").select("tree", "digest"))
        level = parents.where("size > 1")
        left = level.count()
        if not left:
            return levels, roots
        if left <= ONE_TASK:
            level = level.coalesce(1)


def descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the `path` of each: the digests beside it and beside all nodes above it,
    followed by the path that `tops` holds for its tree. Further columns of `tops` are handed down."""
    above = tops.withColumns({"position": F.lit(0).cast("long"), "size": F.lit(1).cast("long")})
    handed = [c for c in above.columns if c not in ("tree", "position", "size", "path")]
    for nodes in reversed(levels):
        parents = above.withColumnsRenamed({"position": "_position", "size": "_size", "path": "_path"})
        nodes = nodes.withColumns({"_position": F.floor(F.col("position") / fanout), "_size": F.ceil(F.col("size") / fanout)})
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(STEPS))
        below = nodes.join(parents, ["tree", "_position", "_size"]).withColumn("path", F.concat(step, "_path")).drop("_position", "_size", "_path", "before", "after")
        above = below.select("tree", "position", "size", "path", *handed).unionByName(tops.withColumns({"position": F.lit(0).cast("long"), "size": F.lit(1).cast("long")}))
    return below


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: _hex(F.concat(s["before"], s["after"]))), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda d, s: F.sha2(F.concat(_hex(s["before"]), d, _hex(s["after"])), 256))


def manifest(rows: DataFrame, key: str, group: str, digest: str, fanout: int = 8) -> DataFrame:
    """Trees over the digests in column `digest`: one for each value of `group`, with its rows by
    `key`, and one over the groups' roots, by `group`. Null comes first in both.

    Returns the rows' columns with `subroot`, `root` and `path`. Each `fanout` consecutive nodes
    have a parent; the last run may be shorter, even a single node. A lone leaf is its group's
    root. Rows with equal keys stand in the order of their digests, so that repeated rows give the
    same trees in any run. Without rows the result is empty.
    Columns of the rows that are named like a result are left out.
    """
    prepare_session(rows.sparkSession)
    inner = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"))
    placed = with_position(inner, "group", "key", "digest")
    groups = with_position(placed.groupBy("group").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size")), "start")
    groups = groups.select(F.col("group").alias("_group"), "start", "size", F.col("position").alias("tree")).checkpoint()
    trees = groups.count()
    known = F.broadcast(groups) if trees <= BROADCAST_TREES else groups
    leaves = placed.join(known, F.col("group").eqNullSafe(F.col("_group"))).drop("_group", "group", "key")
    levels, roots = climb(leaves.withColumn("position", F.col("position") - F.col("start")).drop("start"), fanout)
    tops = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees).cast("long").alias("size"), "digest")
    top_levels, root = climb(tops.checkpoint(), fanout)
    root = root.select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("path"))
    subroots = descend(top_levels, root, fanout).select(F.col("position").alias("tree"), F.col("digest").alias("subroot"), "root", "path").checkpoint()
    results = ["subroot", "root", "path"]
    return descend(levels, subroots, fanout).select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in results], *results)
