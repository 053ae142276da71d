"""Benchmark passages in documents, by greedy string tiling.

Runs of five words that a document shares with a benchmark item are its seeds, found with a
rolling Karp-Rabin hash. Seeds in line make up matches; the longest match is marked first and
no word counts twice. An item is leaked if the marked words cover enough of it, in whatever
order its parts stand in the document.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.text import prepare_session, coded_words, utf8

SEED_WORDS = 5
ITEM_BYTES = 16 << 20  # benchmark text held by a task at a time
PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
BASE = np.uint64(0x100000001B3)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Lower-cased words without ASCII punctuation, as `coded_words` gives them."""
    plain = [t.translate(PLAIN) for t in utf8(pc.utf8_lower(texts))]
    return coded_words(pa.array(plain, pa.large_binary()).cast(pa.large_string()), lower=False)


def rolling(ids: np.ndarray) -> np.ndarray:
    """Hash of each run of `SEED_WORDS` word numbers."""
    n = max(0, len(ids) - SEED_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for j in range(SEED_WORDS):
        out = out * BASE + ids[j : j + n].astype(np.uint64)
    return out * np.uint64(0x9E3779B97F4A7C15)


def tile(item_at: np.ndarray, doc_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiles (item word, document word, length) from seeds at equal runs of words: always the
    longest match whose words are all unmarked; among equals the first in the item."""
    order = np.lexsort((item_at, doc_at - item_at))
    i, d = item_at[order], (doc_at - item_at)[order]
    cuts = np.flatnonzero((np.diff(i) != 1) | (np.diff(d) != 0)) + 1
    begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(i)]])
    heap = [(-(int(e - b) + SEED_WORDS - 1), int(i[b]), int(i[b] + d[b])) for b, e in zip(begins, ends, strict=True)]
    heapq.heapify(heap)
    item_marked, doc_marked, tiles = set(), set(), []
    while heap:
        length, a, b = heapq.heappop(heap)
        free = [a + k not in item_marked and b + k not in doc_marked for k in range(-length)]
        if all(free):
            item_marked.update(range(a, a - length))
            doc_marked.update(range(b, b - length))
            tiles.append((a, b, -length))
            continue
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= SEED_WORDS:
                    heapq.heappush(heap, (start - k, a + start, b + start))
                start = None
    return tiles


class Benchmark:
    """Items as word numbers, with a sorted table of their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        codes, words, counts = plain_words(pa.array(texts, pa.large_string()))
        self.ids, self.sizes = ids, counts
        self.vocabulary = {w: i + 1 for i, w in enumerate(words)}
        item = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = rolling(codes + 1)
        inside = item[: len(seeds)] == item[len(item) - len(seeds) :]
        order = np.argsort(seeds[inside], kind="stable")
        self.seeds = seeds[inside][order]
        self.item, self.place = item[: len(seeds)][inside][order], place[: len(seeds)][inside][order]

    def leaks(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        """Leaked items of each text."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        codes, words, counts = plain_words(texts)
        if not len(codes) or not len(self.seeds):
            return out
        ids = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))[codes]
        doc = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = rolling(ids)
        n = len(hashes)
        known = np.convolve(ids > 0, np.ones(SEED_WORDS, int), "valid") == SEED_WORDS if n else np.zeros(0, bool)
        at = np.flatnonzero(known & (doc[:n] == doc[len(doc) - n :]))
        low, high = np.searchsorted(self.seeds, hashes[at]), np.searchsorted(self.seeds, hashes[at], "right")
        found = high - low
        at = np.repeat(at, found)
        seed = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(found.sum())
        pair = doc[at] * len(self.ids) + self.item[seed]
        order = np.argsort(pair, kind="stable")
        pair, at, seed = pair[order], at[order], seed[order]
        for some in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(pair)) + 1) if len(pair) else []:
            text, item = divmod(int(pair[some[0]]), len(self.ids))
            tiles = tile(self.place[seed[some]], place[at[some]])
            share = sum(t[2] for t in tiles) / int(self.sizes[item])
            if share >= coverage:
                parts = [{"item_word": a, "doc_word": b, "words": c} for a, b, c in sorted(tiles)]
                out[text].append({"item_id": self.ids[item], "coverage": share, "tiles": parts})
        return out


LEAK = "array<struct<item_id: long, coverage: double, tiles: array<struct<item_word: int, doc_word: int, words: int>>>>"
LEAK_ARROW = pa.list_(pa.struct([
    ("item_id", pa.int64()),
    ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]))),
]))


def _leaks_udf(spark: SparkSession, items: Benchmark, coverage: float):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(LEAK)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.leaks(texts, coverage), LEAK_ARROW)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Add `leaks` to every row: the items of `benchmark` (`item_id`, `text`) of whose words at least
    the share `coverage` stands in the row's whole `text`, with the tiles that show where.

    Items of fewer than five words can't match. Null and empty texts have no leaks. Repeated rows
    stay; a column named `leaks` is replaced. A benchmark too large for a task's memory is taken in
    blocks, each compared with all rows.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(_leaks_udf(spark, Benchmark([r[0] for r in rows], [r[1] for r in rows]), coverage)("text"))
    return docs.withColumn("leaks", F.concat(*found))
