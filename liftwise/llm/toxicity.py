"""Toxicity scores from a small recurrent network.

Each word enters as a word vector beside the sum of its character n-gram vectors.
A gated recurrent unit reads every window of words in both directions, attention pools the
states, and a logistic unit scores the window. Windows overlap by a quarter and cover the whole
text; a text is as toxic as its worst window, so one insult in a long text counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.text import WordTable, prepare_session, coded_words, labelled_texts, ngram_buckets, release_kept, word_buckets, word_slices

WINDOW, STEP = 32, 24
WORD_INPUTS, CHAR_INPUTS, STATES = 4, 4, 6
INPUTS = WORD_INPUTS + CHAR_INPUTS
BITS = 17
NGRAMS = (3, 5, 7)
CHAR_SCALE = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window, for texts laid end to end. Windows start
    every `STEP` words until one reaches the text's end; an empty text has one empty window."""
    n = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(counts)), n)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    first = np.repeat(np.cumsum(counts) - counts, n) + within
    return first, np.minimum(WINDOW, counts[text] - within), text


class ToxicityNetwork:
    """Bidirectional gated recurrent network with attention pooling, in numpy. Arrays hold
    (time, feature, window), so that each step works on whole rows."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.words = draw(1 << BITS, WORD_INPUTS) * np.float32(0.05)
        self.grams = draw(1 << BITS, CHAR_INPUTS) * np.float32(0.05)
        self.net = {"A": draw(STATES, 2 * STATES), "a": draw(STATES), "o": draw(2 * STATES), "k": np.zeros(1, np.float32)}
        for side in "fb":
            self.net |= {"W" + side: draw(3 * STATES, INPUTS), "U" + side: draw(3 * STATES, STATES), "c" + side: np.zeros((3 * STATES, 1), np.float32)}

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """Input vector of each distinct word: word inputs, then summed n-gram inputs."""
        out = np.empty((len(words), INPUTS), np.float32)
        for at in word_slices(words):
            some = words[at]
            buckets, owners = ngram_buckets(some, NGRAMS, BITS)
            out[at, :WORD_INPUTS] = self.words[word_buckets(some, BITS)]
            for j in range(CHAR_INPUTS):
                out[at, WORD_INPUTS + j] = np.bincount(owners, self.grams[:, j][buckets], len(some)) * CHAR_SCALE
        return out

    def _read(self, x: np.ndarray, there: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one direction."""
        W, U, c, H = self.net["W" + side], self.net["U" + side], self.net["c" + side], STATES
        steps, _, lanes = x.shape
        h, out = np.zeros((H, lanes), np.float32), np.empty((steps, H, lanes), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            own, u = W @ x[t] + c, U @ h
            gates = _sigmoid(own[: 2 * H] + u[: 2 * H])
            z, r = gates[:H], gates[H:]
            if not there[t].all():
                z[:, ~there[t]] = 1  # padding leaves the state alone
            new = np.tanh(own[2 * H :] + r * u[2 * H :])
            if keep is not None:
                keep.append((t, h, z, r, new, u[2 * H :]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def forward(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window."""
        n = self.net
        h = np.concatenate([self._read(x, there, s, None if keep is None else keep.setdefault(s, [])) for s in "fb"], 1)
        t = np.tanh(n["A"] @ h)
        w = np.exp(n["a"] @ t) * there + np.float32(1e-9)
        w /= w.sum(0)
        pooled = (w[:, None] * h).sum(0)
        if keep is not None:
            keep |= {"h": h, "t": t, "w": w, "pooled": pooled}
        return n["o"] @ pooled + n["k"][0]

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss for the network and for its inputs."""
        n, keep, H = self.net, {}, STATES
        d = ((_sigmoid(self.forward(x, there, keep)) - label) / len(label)).astype(np.float32)
        h, t, w = keep["h"], keep["t"], keep["w"]
        dp = n["o"][:, None] * d
        dw = (h * dp).sum(1)
        de = w * (dw - (w * dw).sum(0))
        dt = de[:, None] * n["a"][:, None] * (1 - t * t)
        g = {"o": keep["pooled"] @ d, "k": d.sum(keepdims=True), "a": np.einsum("tb,tkb->k", de, t), "A": (dt @ h.swapaxes(1, 2)).sum(0)}
        dh_all = w[:, None] * dp + n["A"].T @ dt
        dx = np.zeros_like(x)
        for k, side in enumerate("fb"):
            U, W, dh = n["U" + side], n["W" + side], np.zeros((H, x.shape[2]), np.float32)
            g |= {name + side: np.zeros_like(n[name + side]) for name in "WUc"}
            for step, before, z, r, new, un in reversed(keep[side]):
                dh = dh + dh_all[step, k * H : (k + 1) * H]
                dnew = dh * (1 - z) * (1 - new * new)
                # Where z was set to 1 for padding, z * (1 - z) is 0 and nothing flows.
                dz, dr = dh * (before - new) * z * (1 - z), dnew * un * r * (1 - r)
                own, rec = np.concatenate([dz, dr, dnew]), np.concatenate([dz, dr, dnew * r])
                g["U" + side] += rec @ before.T
                g["W" + side] += own @ x[step].T
                g["c" + side] += own.sum(1, keepdims=True)
                dx[step] += W.T @ own
                dh = dh * z + U.T @ rec
        return g, dx

    def score_windows(self, codes: np.ndarray, vectors: np.ndarray, first: np.ndarray, size: np.ndarray, lanes: int = 2048) -> np.ndarray:
        """Logit of every window, a bounded number of windows at a time. `codes` has each
        word's row in `vectors`."""
        out, steps = np.empty(len(first), np.float32), np.arange(WINDOW)[:, None]
        columns = np.ascontiguousarray(vectors.T)
        for i in range(0, len(first), lanes):
            there = steps < size[i : i + lanes]
            x = np.zeros((WINDOW, INPUTS, there.shape[1]), np.float32)
            if len(codes):
                at = codes[np.where(there, first[i : i + lanes] + steps, 0)]
                for j in range(INPUTS):
                    x[:, j] = columns[j][at]
            out[i : i + lanes] = self.forward(x, there)
        return out

    def score_texts(self, codes: np.ndarray, vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of the worst window of each text."""
        first, size, text = windows_of(counts)
        logits = self.score_windows(codes, vectors, first, size)
        worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(counts)))) if len(counts) else logits
        return _sigmoid(worst.astype(np.float64))

    def fit(self, texts: list[str], labels: list[int], rounds: int = 3, passes: int = 3, rate: float = 0.02) -> "ToxicityNetwork":
        """Learn from labelled whole texts.

        The first word input and the first n-gram input start as the log odds of occurring in
        toxic texts. Each round then trains on the worst window of every text, as the network
        of the round before ranks them (at first, by those log odds), on a random other window
        of each clean text, and on the empty window as a clean one.
        """
        rng, y = np.random.default_rng(11), np.array(labels, np.float32)
        if len(y) == 0 or y.min() == y.max():
            self.net["o"][:] = 0
            self.net["k"][:] = 6 if len(y) and y[0] else -6
            return self
        codes, words, counts = coded_words(pa.array(texts, pa.large_string()))
        of_word, by_word, sizes = word_buckets(words, BITS), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for some in word_slices(words):
            found, owners = ngram_buckets(words[some], NGRAMS, BITS)
            by_word.append(found[np.argsort(owners, kind="stable")])
            sizes.append(np.bincount(owners, minlength=some.stop - some.start))
        buckets, starts = np.concatenate(by_word), np.cumsum(np.concatenate(sizes))
        del by_word

        def spread(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Buckets of the n-grams of some words, and for each the word's place in `some`."""
            sizes = starts[some + 1] - starts[some]
            flat = np.repeat(starts[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            return buckets[flat], np.repeat(np.arange(len(some)), sizes)

        def odds(features) -> np.ndarray:
            """Log odds of each bucket to occur in toxic texts, a few texts at a time."""
            toxic, clean = np.zeros(1 << BITS), np.zeros(1 << BITS)
            for i in range(0, len(y), 100):
                low, high = np.searchsorted(of_text, [i, i + 100])
                at, place = features(of_code[low:high])
                pair = np.unique(of_text[low:high][place] << BITS | at)
                label, at = y[pair >> BITS], pair & ((1 << BITS) - 1)
                toxic += np.bincount(at, label, 1 << BITS)
                clean += np.bincount(at, 1 - label, 1 << BITS)
            ratio = (toxic + 1) / (y.sum() + 1) * ((1 - y).sum() + 1) / (clean + 1)
            return np.clip(np.log(ratio), -4, 4) * (toxic + clean > 4)

        seen = np.unique(np.repeat(np.arange(len(counts)), counts) * max(1, len(words)) + codes)
        of_text, of_code = seen // max(1, len(words)), seen % max(1, len(words))
        self.words[:, 0] = odds(lambda some: (of_word[some], np.arange(len(some))))
        self.grams[:, 0] = odds(spread)

        first, size, text = windows_of(counts)
        begins, steps = np.searchsorted(text, np.arange(len(y))), np.arange(WINDOW)[:, None]
        v = self.vectors(words) if words else np.zeros((1, INPUTS), np.float32)
        toxic_words = v[:, 0] + v[:, WORD_INPUTS]
        codes = codes if len(codes) else np.zeros(1, np.int64)
        there = steps < size
        rank = np.where(there, toxic_words[codes[np.where(there, first + steps, 0)]], -9).max(0)
        moments: dict[str, list[np.ndarray]] = {}
        k = 0
        for turn in range(rounds):
            if turn:
                rank = self.score_windows(codes, self.vectors(words), first, size)
            worst = np.lexsort((-rank, text))[begins]
            other = (begins + rng.random(len(y)) * np.bincount(text, minlength=len(y))).astype(np.int64)
            chosen = np.concatenate([worst, other[y == 0]])
            for _ in range(passes):
                rng.shuffle(chosen)
                for some in np.array_split(chosen, -(-len(chosen) // 256)):
                    k += 1
                    there = np.pad(steps < size[some], ((0, 0), (0, 1)))
                    at = codes[np.where(there[:, :-1], first[some] + steps, 0)]
                    used, back = np.unique(at[there[:, :-1]], return_inverse=True)
                    x = np.zeros((*there.shape, INPUTS), np.float32)
                    x[there] = self.vectors([words[i] for i in used])[back] if len(used) else 0
                    g, dx = self.gradients(np.ascontiguousarray(x.swapaxes(1, 2)), there, np.append(y[text[some]], 0))
                    for name, value in g.items():
                        m, s = moments.setdefault(name, [np.zeros_like(value), np.zeros_like(value)])
                        m += 0.1 * (value - m)
                        s += 0.01 * (value * value - s)
                        self.net[name] -= rate * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-6)
                    dx = dx.swapaxes(1, 2)[there]
                    dv = np.stack([np.bincount(back, dx[:, j], len(used)) for j in range(INPUTS)], 1) * rate
                    np.add.at(self.words, of_word[used], -dv[:, :WORD_INPUTS].astype(np.float32))
                    at, place = spread(used)
                    np.add.at(self.grams, at, (-CHAR_SCALE * dv[place, WORD_INPUTS:]).astype(np.float32))
        return self


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The network fitted on all rows of the partition, pickled."""
    release_kept()
    rows = sorted((row for batch in batches for row in zip(*batch.to_pydict().values())), key=lambda r: r[0])
    model = ToxicityNetwork().fit([text for _, text, _ in rows], [int(label) for *_, label in rows])
    yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicityNetwork:
    """Fit on at most `per_label` toxic and as many clean labelled texts of `docs`; `labels` has
    `doc_id` and `toxic` (0 or 1). Without texts of both labels every score is the same.

    The sample is fitted in a task, which Spark repeats if its executor is lost; the driver
    only gets the network, whose size is fixed.
    """
    prepare_session(docs.sparkSession)
    sample = labelled_texts(docs, labels, "toxic", per_label).select("doc_id", "text", "label")
    fitted = sample.repartition(1).mapInArrow(_fit_in_task, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else ToxicityNetwork().fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityNetwork) -> DataFrame:
    """Add `score` (0 to 1, of the worst window) and `predicted` (1 from 0.5) to every row.

    Null and empty texts get the score of an empty window, which training marks as clean. Repeated rows stay; columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(model)  # of fixed size, whatever the data

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_kept()
        net = shared.value
        table = WordTable(net.vectors)
        for texts in batches:
            codes, words, counts = coded_words(texts)
            yield pa.array(net.score_texts(codes, table.rows(words), counts))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
