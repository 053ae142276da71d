"""Near-duplicate groups by SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts. A
tile holds fingerprints with the same number of set bits in each 16-bit quarter. Two
fingerprints can't be closer than their quarters' counts differ in total, so pairs of tiles
whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftwise.llm.text import prepare_session, release_kept, utf8
from liftwise.operators.components import connected_components

SEED = 42
TILE = 1024
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's shingles: a bit is set if over half of their hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    begins = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, stops, strict=True)], "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.einsum("pv,vb->pb", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), BITS_OF_BYTE)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that lie within the radius of each other.
    Where there are more links than fingerprints, one link to the group's smallest is enough."""
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
    if len(i) <= len(a) + len(b):
        return a[i], b[j]
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[i], at[len(a) + j]
    label = np.arange(len(both))
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            return both, both[label]


def _links(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column(0), batch.column(1)):
                sides.append((column.values.to_numpy().view(np.uint64), column.offsets.to_numpy().tolist()))
            (a, a_at), (b, b_at) = sides
            found = [links_between(a[a_at[r] : a_at[r + 1]], b[b_at[r] : b_at[r + 1]], radius) for r in range(batch.num_rows)]
            src, dst = (np.concatenate([np.zeros(0, np.uint64), *side]) for side in (zip(*found) if found else ((), ())))
            real = src != dst
            yield pa.RecordBatch.from_arrays([pa.array(x[real].view(np.int64)) for x in (src, dst)], ["src", "dst"])

    return compare


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (`src`, `dst`) that connect the distinct fingerprints in column `print` whose bits
    differ in at most `radius` places."""
    quarter = lambda q: F.bit_count(F.shiftrightunsigned("print", 16 * q).bitwiseAND(0xFFFF)).cast("int")
    # Counts 0 to 16 are stored from `radius` up in eight bits each, so that sums never carry over.
    cell = sum((quarter(q) + radius) * (1 << 8 * q) for q in range(4))
    cells = prints.select("print", cell.cast("long").alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiles = (
        cells.join(sizes, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("print"), "tiles").alias("tile"))
        .agg(F.collect_list("print").alias("prints"))
    )
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    steps = sorted(s for s in (sum(x << 8 * q for q, x in enumerate(d)) for d in steps) if s >= 0)  # each pair once
    near = tiles.select(F.explode(F.lit(steps)).alias("step"), "cell", F.col("tile").alias("other"), F.col("prints").alias("others"))
    near = near.withColumn("cell", F.col("cell") + F.col("step"))
    pairs = near.join(tiles, "cell").where("step > 0 or other <= tile")
    return pairs.select("others", "prints").mapInArrow(_links(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Fingerprint and group of every document.

    Returns per row `doc_id`, `fingerprint` (16 hex digits) and `component_id`: the smallest `doc_id`
    reachable over links of at most `radius` differing bits. Texts of fewer than `shingle` words are
    one shingle. Null and empty texts have fingerprint zero and are linked like any other. Repeated
    rows stay, and other columns are left out; a group without any `doc_id` has a null id.
    """
    prepare_session(docs.sparkSession)

    @F.arrow_udf("long")
    def prints_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_kept()
        for texts in batches:
            yield pa.array(np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64))

    prints = docs.select("doc_id", prints_of("text").alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = link_fingerprints(distinct.select("print"), radius)
    groups = connected_components(distinct.select(F.col("print").alias("node")), links)
    first = distinct.join(groups, F.col("print") == F.col("node")).select("print", "label", "first")
    smallest = first.groupBy("label").agg(F.min("first").alias("component_id"))
    by_print = first.select("print", "label").join(smallest, "label").select("print", "component_id")
    return prints.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
