"""Language-model scores from a probabilistic suffix tree over bytes.

A text is the sequence of its lower-cased words, joined by spaces and closed by an end mark.
The tree keeps a context of up to six bytes if its next-byte distribution diverges from that
of the context one byte shorter; distributions are smoothed towards the shorter context's.
Reading a text, each byte is scored in the state of the longest kept context before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from liftwise.llm.text import prepare_session, coded_words, utf8
from liftwise.session import new_output_dir

DEPTH = 6
SEGMENT = 1024
SLICE = 2 << 20  # bytes of text scored at a time
END = b"\n"  # no word holds it


def as_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, with the first and the last position to predict of each.
    Every text has `DEPTH` end marks before it, so that its first bytes have a context too."""
    parts = [END * DEPTH + b" ".join(t.lower().split()) + END for t in texts]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    starts = ends - np.array([len(p) for p in parts], np.int64) + DEPTH
    return np.frombuffer(b"".join(parts), np.uint8), starts, ends


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stream, starts, _ = as_stream(utf8(batch.column(0)))
        grams = np.zeros(max(0, len(stream) - DEPTH), np.uint64)
        for j in range(DEPTH + 1):
            grams = (grams << np.uint64(8)) | stream[j : j + len(grams)]
        predicted = np.ones(len(grams), bool)
        predicted[(starts[1:, None] - DEPTH - np.arange(1, DEPTH + 1)).ravel()] = False  # the marks before each text
        found, n = np.unique(grams[predicted], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["gram", "n"])


class SuffixAutomaton:
    """The suffix tree as a table: next state and log10 probability per state and symbol."""

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]], divergence: float = 8.0):
        """`grams[k]` has, for contexts of `k` bytes, context-and-next-byte numbers and counts."""
        seen = np.unique(grams[0][0]) if len(grams[0][0]) else np.zeros(0, np.int64)
        # Bytes that training never showed share one symbol; another marks the end of a segment.
        self.symbol = np.full(257, len(seen), np.int16)
        self.symbol[seen] = np.arange(len(seen))
        self.width = A = len(seen) + 2
        self.symbol[256] = A - 1
        n = np.zeros(A - 1)
        n[self.symbol[grams[0][0]]] = grams[0][1]
        unseen = 256 - len(seen)
        root = ((n + np.append(np.ones(len(seen)), unseen)) / (n.sum() + 256)).astype(np.float32)
        contexts, chances, kept = [np.zeros(1, np.int64)], [root[None]], [np.ones(1, bool)]
        for k in range(1, len(grams)):
            gram, count = grams[k]
            own, row = np.unique(gram >> 8, return_inverse=True)
            shorter = own & ((1 << 8 * (k - 1)) - 1)
            up = np.minimum(np.searchsorted(contexts[-1], shorter), len(contexts[-1]) - 1)
            real = contexts[-1][up] == shorter
            n = np.zeros((len(own), A - 1), np.float32)
            np.add.at(n, (row, self.symbol[gram & 255]), count)
            n, own, up = n[real], own[real], up[real]
            above = chances[-1][up]
            kinds = (n > 0).sum(1, keepdims=True, dtype=np.float32)
            mine = (n + kinds * above) / (n.sum(1, keepdims=True) + kinds)
            keep = (n * np.log(mine / above)).sum(1) >= divergence
            chances.append(np.where(keep[:, None], mine, above))
            contexts.append(own)
            kept.append(keep)
        # A state needs its prefixes as states, so that the next state follows from the last one.
        for k in range(len(contexts) - 1, 1, -1):
            needed = np.unique(contexts[k][kept[k]] >> 8)
            kept[k - 1] |= np.isin(contexts[k - 1], needed)
            kept[k] &= np.isin(contexts[k] >> 8, contexts[k - 1])
        states = [c[keep] for c, keep in zip(contexts, kept, strict=True)]
        first = np.concatenate([[0], np.cumsum([len(s) for s in states])])
        chance = np.concatenate([c[keep] for c, keep in zip(chances, kept, strict=True)])
        chance[:, -1] /= max(1, unseen)
        self.log = np.zeros((first[-1], A), np.float32)
        self.log[:, :-1] = np.log10(np.maximum(chance, 1e-30))
        self.next = np.zeros((first[-1], A), np.int32)
        for k, own in enumerate(states):
            longer = (own[:, None] << 8 | seen) if len(seen) else np.zeros((len(own), 0), np.int64)
            found = np.zeros(longer.shape, np.int32)
            for j in range(1, min(k + 1, len(states) - 1) + 1):
                if len(states[j]):
                    part = longer & ((1 << 8 * j) - 1)
                    at = np.minimum(np.searchsorted(states[j], part), len(states[j]) - 1)
                    found = np.where(states[j][at] == part, first[j] + at, found)
            self.next[first[k] : first[k + 1], : len(seen)] = found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text, for a bounded number of bytes at a time."""
        part = np.cumsum([len(t) for t in texts], dtype=np.int64) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return np.concatenate([self._score(texts[a:b]) for a, b in zip(cuts, cuts[1:])])

    def _score(self, texts: list[bytes]) -> np.ndarray:
        """Texts are read in segments side by side; each begins `DEPTH` bytes early, after which
        its state no longer depends on where it began."""
        stream, starts, ends = as_stream(texts)
        symbols = np.append(self.symbol[stream], self.symbol[256])
        n = -(-(ends - starts) // SEGMENT)
        text = np.repeat(np.arange(len(texts)), n)
        begin = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * SEGMENT
        order = np.argsort(begin - ends[text])  # longest rest first: finished segments are at the end
        begin, text = begin[order], text[order]
        rest = np.minimum(SEGMENT, ends[text] - begin)
        state, total = np.zeros(len(begin), np.int64), np.zeros(len(begin))
        following, log, A = self.next.ravel(), self.log.ravel(), self.width
        for t in range(-DEPTH, int(rest.max(initial=0))):
            live = len(rest) if t < 0 else int(np.searchsorted(-rest, -t))
            at = state[:live] * A + symbols[begin[:live] + t]
            if t >= 0:
                total[:live] += log[at]
            state[:live] = following[at]
        return np.bincount(text, total, len(texts))


def fit_suffix_tree(texts: DataFrame, rarest: float = 5e-6) -> SuffixAutomaton:
    """Fit on the whole `text` of every row.

    Contexts rarer than the share `rarest` of all bytes are left out. At most `1 / rarest` contexts
    of each length remain, whatever the corpus, so the tree is small enough for the driver.
    """
    prepare_session(texts.sparkSession)
    top = texts.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    suffixes = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")) for k in range(DEPTH + 1)]))
    counts = top.select(suffixes.alias("s"), "n").groupBy("s.k", "s.gram").agg(F.sum("n").alias("n"))
    folder = new_output_dir(texts.sparkSession, "contexts")
    counts.write.parquet(folder)
    counts = texts.sparkSession.read.parquet(folder)
    total = counts.where("k = 0").agg(F.sum("n")).first()[0] or 0
    context = F.shiftright("gram", 8)
    common = counts.groupBy("k", context.alias("context")).agg(F.sum("n").alias("all")).where(F.col("all") >= rarest * total)
    rows = counts.withColumn("context", context).join(common, ["k", "context"]).select("k", "gram", "n").toArrow()
    k, gram, n = (rows.column(i).to_numpy() for i in range(3))
    return SuffixAutomaton([(gram[k == i], n[k == i]) for i in range(DEPTH + 1)])


def _token_ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _batch_tokens(table: pa.Table) -> pa.Table:
    """Distinct tokens of a batch of texts with their counts in its training texts."""
    codes, words, counts = coded_words(table.column("text").combine_chunks())
    train = table.column("_train").to_numpy(zero_copy_only=False)
    n = np.bincount(codes[np.repeat(train, counts)], minlength=len(words))
    ids = _token_ids([*words, END])
    batch = pa.array(np.full(len(ids), table.column("_batch")[0].as_py()), pa.int64())
    return pa.table({"_batch": batch, "token": ids, "n": np.append(n, train.sum())})


def score_texts(docs: DataFrame, train: Column, batch_rows: int = 4000) -> DataFrame:
    """Score every whole text with a suffix tree and with token frequencies.

    Both learn from the rows where `train` holds. Returns per row `doc_id`, `held_out`, `n_tokens`
    (words and one end), `n_known` (those that training texts have), `train_tokens`, `base_score`
    (log10 probability by add-one token frequencies) and `score` (by the suffix tree). A null text
    is empty; repeated rows stay, and other columns are left out.

    Token counts reach the texts by batches: texts are dealt into batches of about `batch_rows`, a
    batch asks once for each distinct token, and gets the counts back together with its texts.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("_train"))
    model = spark.sparkContext.broadcast(fit_suffix_tree(slim.where("_train")))
    batches = max(1, math.ceil(docs.count() / batch_rows))
    slim = slim.withColumn("_batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)))

    same = Window.partitionBy("token")
    folder = new_output_dir(spark, "token-counts")
    (
        slim.groupBy("_batch").applyInArrow(_batch_tokens, "_batch long, token long, n long")
        .select("_batch", "token", "n", F.sum("n").over(same).alias("c"), (F.min("_batch").over(same) == F.col("_batch")).alias("first"))
        .where("c > 0")
        .write.parquet(folder)
    )
    counted = spark.read.parquet(folder)
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if("first")).first()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        text = texts.column("text").combine_chunks()
        codes, words, n = coded_words(text)
        order = np.argsort(counts.column("token").to_numpy())
        known, c = np.append(counts.column("token").to_numpy()[order], 0), np.append(counts.column("c").to_numpy()[order], 0)
        ids = _token_ids([*words, END])
        at = np.searchsorted(known[:-1], ids)
        c = np.where(known[at] == ids, c[at], 0)
        doc = np.repeat(np.arange(len(n)), n)
        base = np.bincount(doc, np.log10(c[codes] + 1), len(n)) + np.log10(c[-1] + 1) - (n + 1) * math.log10(total + distinct + 1)
        return pa.table({
            "doc_id": texts.column("doc_id"),
            "held_out": ~texts.column("_train").to_numpy(zero_copy_only=False),
            "n_tokens": n + 1,
            "n_known": np.bincount(doc[c[codes] > 0], minlength=len(n)) + int(c[-1] > 0),
            "train_tokens": np.full(len(n), total, np.int64),
            "base_score": base,
            "score": model.value.score(utf8(text)),
        })

    return (
        slim.groupBy("_batch")
        .cogroup(counted.select("_batch", "token", "c").groupBy("_batch"))
        .applyInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
