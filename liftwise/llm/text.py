"""Steps shared by the text operators: Arrow batches of bounded size, words and hashed
character n-grams, and samples of labelled texts for fitting models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.session import ensure_checkpoint_dir, ship_package

BATCH_BYTES = 8 << 20
SLICE_BYTES = 512 << 10  # text of words whose n-grams are held at a time

# Large objects that a worker process keeps for its next tasks.
KEPT: dict[str, object] = {}


def release_kept() -> None:
    """Free what earlier tasks of this worker process kept, and give Arrow's unused memory back to the
    system. Spark runs the tasks of different operators in the same processes, so those that have no
    use for it and need memory themselves call this."""
    KEPT.clear()
    pa.default_memory_pool().release_unused()


def prepare_session(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """What the text operators need of a session: this package on the Python workers, Arrow
    batches cut by size as well as by rows, so that very long texts need no more memory than
    short ones, and shuffle files removed once the query that wrote them has ended."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null is empty."""
    return [x or b"" for x in texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def word_slices(words: list[bytes]) -> Iterator[slice]:
    """Consecutive slices of the words, each with a bounded amount of text or a single word. N-grams take
    many times the memory of their text, and in scripts without spaces a word can be a whole paragraph."""
    begin, size = 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size > SLICE_BYTES and i > begin:
            yield slice(begin, i)
            begin, size = i, len(word) + 1
    if words:
        yield slice(begin, len(words))


def ngram_buckets(words: list[bytes], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and word index of every byte n-gram of the words. A boundary mark
    before and after each word makes prefixes and suffixes features of their own."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    raw = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8)
    mark, wide = raw == 10, raw.astype(np.uint64)
    owner = (np.cumsum(mark) - 1).astype(np.int32)
    buckets, owners = [], []
    for n in sizes:
        size = len(raw) - n + 1
        if size <= 0:
            continue
        value, inside = np.full(size, n, np.uint64), np.zeros(size, bool)
        for j in range(n):
            value = (value << np.uint64(8)) | wide[j : j + size]
            if 0 < j < n - 1:
                inside |= mark[j : j + size]
        if n == 2:
            inside = mark[:size] & mark[1:]
        at = np.flatnonzero(~inside)
        buckets.append(((value[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32))
        owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


def word_buckets(words: list[bytes], bits: int) -> np.ndarray:
    """Hash bucket of each whole word."""
    return np.fromiter(map(crc32, words), np.int64, len(words)) & ((1 << bits) - 1)


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """All words of all texts as numbers into a list of the distinct words, that list, and each
    text's number of words. The splitting and the numbering are Arrow's own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py() if len(lists) else np.zeros(1, np.int64)
    coded = flat.filter(real).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.large_binary()).to_pylist(), np.diff(ends[offsets])


class WordTable:
    """Feature rows of words, computed once per distinct word and kept from batch to batch.
    When more than `limit` words have gathered it starts anew, which bounds a task's memory."""

    def __init__(self, features: Callable[[list[bytes]], np.ndarray], limit: int = 500_000):
        self.features, self.limit = features, limit
        self._reset()

    def _reset(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.known: np.ndarray | None = None
        self.size = 0

    def rows(self, words: list[bytes]) -> np.ndarray:
        """A feature row for each of the words."""
        if self.size > self.limit:
            self._reset()
        codes = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        fresh = list(islice(self.ids, self.size, None))
        new = np.concatenate([self.features(fresh[some]) for some in word_slices(fresh)] or [self.features([])])
        if self.known is None or len(self.ids) > len(self.known):
            grown = np.empty((max(len(self.ids), 2 * self.size), *new.shape[1:]), new.dtype)
            if self.known is not None:
                grown[: self.size] = self.known[: self.size]
            self.known = grown
        self.known[self.size : len(self.ids)] = new
        self.size = len(self.ids)
        return self.known[codes]


def _sampled_ids(labels: DataFrame, label: str, per_label: int) -> dict[object, object]:
    """Label of each sampled `doc_id`: of every label the ids with the `per_label` smallest hashes.

    The number of rows of a label tells below which hash those ids lie, with a wide margin, so
    that no label's rows meet in one task and only a bounded number of ids is gathered.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    place, low = F.xxhash64("doc_id"), F.lit(False)
    for value, rows in known.groupBy("label").count().collect():
        share = min(1.0, (1.2 * per_label + 200) / rows)
        low |= (F.col("label") == F.lit(value)) & (place <= min(2**63 - 1, int(share * 2**64) - 2**63))
    taken: defaultdict[object, int] = defaultdict(int)
    by_id = {}
    for doc_id, value, _ in sorted(known.where(low).distinct().withColumn("place", place).collect(), key=lambda r: (r[2], r[0], r[1])):
        if taken[value] < per_label:
            taken[value] += 1
            by_id[doc_id] = value
    return by_id


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most `per_label` texts of each label, chosen by a hash of `doc_id`, as rows of
    (doc_id, text, label): a bounded sample for fitting a model. Of rows that share an id the
    smallest text counts."""
    by_id = _sampled_ids(labels, label, per_label)
    of_label = defaultdict(list)
    for doc_id, value in by_id.items():
        of_label[value].append(doc_id)
    value = F.coalesce(F.lit(None), *[F.when(F.col("doc_id").isin(ids), F.lit(v)) for v, ids in of_label.items()])
    texts = docs.where(F.col("doc_id").isin(list(by_id)) & F.col("text").isNotNull())
    return texts.groupBy("doc_id").agg(F.min("text").alias("text")).withColumn("label", value)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[tuple[str, object]]:
    """The rows of `labelled_texts` as (text, label) pairs on the driver, by `doc_id`."""
    rows = labelled_texts(docs, labels, label, per_label).collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def fold(modulus: int):
    """Remainder of the CRC-32 of `doc_id` written as text; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(0))
