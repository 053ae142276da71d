"""Phrases whose words occur together far more often than apart.

Counting every run of words as text would move the corpus many times over. Instead each run is a
64-bit fingerprint, taken from prefix polynomials, and tasks first count fingerprints only: of word
pairs, then of longer runs whose pairs are all common. Just the runs that pass are materialised, at
the place where a task met them first, and their final counts are of the text itself, so that
fingerprints that collide change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.llm.bit_table import bit_table, in_table
from liftwise.llm.rolling import mixed, window_hashes, word_runs
from liftwise.llm.text import prepare_session, utf8

LONGEST = 4
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
IS_WORD = ~ENDS_PIECE
IS_WORD[[9, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of a batch of texts in one language, with the hashes of all runs within a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.raw = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
        self.starts, self.stops, self.hashes = word_runs(self.raw, IS_WORD)
        pieces = np.cumsum(ENDS_PIECE[self.raw], dtype=np.int32)
        self.piece = pieces[self.starts]
        self.seed = mixed(window_hashes(np.frombuffer(lang.encode(), np.uint8).astype(np.uint64) + np.uint64(1), len(lang.encode())))[:1]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of `size` words."""
        n = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :][:n])
        return at, mixed(window_hashes(self.hashes, size)[at] ^ self.seed)

    def common_runs(self, size: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of over two words in which every pair is in the table."""
        at, _ = pairs = self.runs(2)
        common = np.zeros(len(self.hashes) + 1, bool)
        common[at[in_table(pairs[1], table)]] = True
        at, prints = self.runs(size)
        whole = reduce(np.logical_and, [common[at + i] for i in range(size - 1)])
        return at[whole], prints[whole]

    def materialise(self, at: np.ndarray, prints: np.ndarray, size: int) -> tuple[list[str], np.ndarray]:
        """Text and count of each different run. Runs with one fingerprint are checked, word by
        word, against the first of them; should any differ, words tell the runs apart instead."""
        _, first, group, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        words = np.stack([self.hashes[at + i] for i in range(size)], 1)
        if (words != words[first][group]).any():
            _, first, counts = np.unique(words, axis=0, return_index=True, return_counts=True)
        spans = [[self.raw[a:b].tobytes().decode() for a, b in zip(self.starts[at[first] + i], self.stops[at[first] + i])] for i in range(size)]
        return [" ".join(run) for run in zip(*spans)], counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            texts.setdefault(lang, []).append(text)
        for lang, held in texts.items():
            yield lang, Words(lang, held)


def _counted(found: list[np.ndarray]) -> pa.RecordBatch:
    prints, counts = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "n"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _by_language(batches):
        yield _counted([words.runs(1)[1], words.runs(2)[1]])


def _longer(table):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches):
            yield _counted([words.common_runs(size, table.value)[1] for size in range(3, LONGEST + 1)])

    return count


def _texts(table):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            phrases, sizes, counts = [""], [0], [len(words.hashes)]
            for size in range(1, LONGEST + 1):
                at, prints = words.runs(size)
                common = in_table(prints, table.value)
                texts, found = words.materialise(at[common], prints[common], size)
                phrases += texts
                sizes += [size] * len(texts)
                counts += found.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases)), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())],
                ["lang", "phrase", "size", "n"],
            )

    return count


def count_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """Number of occurrences of every run of one to four words that occurs `min_count` times or
    more in its language: (`lang`, `phrase`, `size`, `f`). The phrase '' of size 0 counts all words."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    common = lambda prints: prints.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    pairs = bit_table(common(texts.mapInArrow(_pairs, "print long, n long")), "print")
    longer = bit_table(common(texts.mapInArrow(_longer(context.broadcast(pairs)), "print long, n long")), "print")
    counted = texts.mapInArrow(_texts(context.broadcast(pairs | longer)), "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(f"f >= {min_count} or size = 0")


def mine_phrases(docs: DataFrame, min_count: int, keep: int) -> DataFrame:
    """The `keep` best phrases of two to four words in each language.

    Returns `lang`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of its two parts at the
    cut where they belong together least, the language's number of words `n` and
    `score` = floor(2,000,000 a / (l + r)). Phrases found `min_count` times or more are ranked, by
    score, count and text, unless a longer phrase holds them and is at least 80 % as frequent. Words
    end at blanks, phrases also at line ends and `.,;:!?`; A to Z count as lower case. A null text
    is empty, a null language `und`. Repeated rows count each time.
    """
    prepare_session(docs.sparkSession)
    counts = count_phrases(docs, min_count).checkpoint()
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count_of = lambda side, name: counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(19)) * 2000000) div (cast(l as decimal(19)) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = [F.struct(F.lit(begin).alias("begin"), F.lit(length).alias("length")) for length in range(2, LONGEST) for begin in range(1, LONGEST - length + 2)]
    inner = phrases.select("lang", "f", "size", "words", F.inline(F.array(*spans))).where("length < size and begin + length - 1 <= size")
    inner = inner.groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer"))
    held = F.expr("cast(longer as decimal(19)) * 100 >= cast(a as decimal(19)) * 80")
    ranked = best.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False))).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= keep)
        .join(words, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
