"""Quality rules for documents: counts that fixed limits judge, then a calibrated classifier.

The classifier is a logistic regression on hashed words and character n-grams. A text's
features are the means over its words, so each distinct word adds one number that is worked
out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.text import WordTable, prepare_session, coded_words, labelled_sample, ngram_buckets, utf8, word_buckets

BITS = 17
NGRAMS = (2, 3, 4)
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(b"#*$%&|<>")))


class QualityModel:
    """Logistic regression with Platt calibration."""

    def __init__(self):
        self.weights, self.bias, self.slope, self.shift = np.zeros(1 << BITS), 0.0, 1.0, 0.0

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets, owners = ngram_buckets(words, NGRAMS, BITS)
        share = 1 / np.maximum(1, np.bincount(owners, minlength=len(words)))
        return (
            np.concatenate([buckets, word_buckets(words, BITS)]),
            np.concatenate([owners, np.arange(len(words))]),
            np.concatenate([share[owners], np.ones(len(words))]),
        )

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        at, owner, value = self.features(words)
        return np.bincount(owner, self.weights[at] * value, len(words))

    def probabilities(self, word_scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of good quality per text, from the scores of its words in order."""
        doc = np.repeat(np.arange(len(counts)), counts)
        raw = self.bias + np.bincount(doc, word_scores, len(counts)) / np.maximum(1, counts)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))

    def fit(self, texts: list[str], labels: list[int], steps: int = 60, rate: float = 0.5) -> "QualityModel":
        """Learn from labelled whole texts; every fifth one is set aside for the calibration."""
        y = np.array(labels, float)
        if len(y) == 0 or y.min() == y.max():
            self.slope, self.shift = 0.0, 4.0 if len(y) == 0 or y[0] else -4.0
            return self
        codes, words, counts = coded_words(pa.array(texts, pa.large_string()), lower=False)
        doc = np.repeat(np.arange(len(counts)), counts)
        pair, n = np.unique(doc * max(1, len(words)) + codes, return_counts=True)
        doc, code = pair // max(1, len(words)), pair % max(1, len(words))
        share = n / counts[doc]
        at, owner, value = self.features(words)
        held = np.arange(len(y)) % 5 == 0
        balance = np.where(y == 1, 0.5 / max(1, y[~held].sum()), 0.5 / max(1, (1 - y[~held]).sum())) * ~held
        squares, bias_square = np.full(1 << BITS, 1e-12), 1e-12
        for _ in range(steps):
            raw = self.bias + np.bincount(doc, self.word_scores_of(at, owner, value, len(words))[code] * share, len(y))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) * balance
            per_word = np.bincount(code, error[doc] * share, len(words))
            g = np.bincount(at, per_word[owner] * value, 1 << BITS)
            squares += g * g
            self.weights -= rate * g / np.sqrt(squares)
            bias_square += error.sum() ** 2
            self.bias -= rate * error.sum() / np.sqrt(bias_square)
        raw = self.bias + np.bincount(doc, self.word_scores_of(at, owner, value, len(words))[code] * share, len(y))
        self._calibrate(raw[held], y[held])
        return self

    def word_scores_of(self, at: np.ndarray, owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(owner, self.weights[at] * value, n)

    def _calibrate(self, raw: np.ndarray, y: np.ndarray) -> None:
        """Fit slope and shift of the logistic curve by Newton steps, with Platt's soft targets."""
        good, bad = y.sum(), (1 - y).sum()
        target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
        x, b = np.stack([raw, np.ones(len(raw))], 1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
            change = np.linalg.solve(slope, x.T @ (p - target))
            b -= np.clip(change, -2, 2)
        self.slope, self.shift = float(max(b[0], 0.0)), float(b[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Fit on at most `per_label` good and as many bad labelled texts of `docs`; `labels` has
    `doc_id` and `quality` (0 or 1)."""
    sample = labelled_sample(docs, labels, "quality", per_label)
    return QualityModel().fit([t for t, _ in sample], [int(y) for _, y in sample])


def repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of three words found twice or more in the text."""
    out, start = np.zeros(len(counts), np.int64), 0
    for i, n in enumerate(counts.tolist()):
        own = codes[start : start + n]
        start += n
        if n < 4:
            continue
        _, pair = np.unique(own[:-1] << 32 | own[1:], return_inverse=True)
        _, window, found = np.unique(pair[:-1] << 32 | own[2:], return_inverse=True, return_counts=True)
        again = found[window] > 1
        covered = np.zeros(n, bool)
        for j in range(3):
            covered[j : n - 2 + j] |= again
        out[i] = covered.sum()
    return out


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, model: QualityModel, keep_from: float = 0.5) -> DataFrame:
    """Add the quality counts and verdicts to every row.

    New columns: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`
    (under 50 words, or over half of them in repeated windows), `probability` of good quality and
    `kept` (not failed, and at least `keep_from` probable). Null and empty texts have zero counts and
    fail. Repeated rows stay; columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(model)  # of fixed size
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(f"struct<{', '.join(f'{n}: long' for n in names)}, probability: double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(shared.value.word_scores)
        for texts in batches:
            codes, words, counts = coded_words(texts, lower=False)
            raw = utf8(texts)
            chars = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
            doc = np.repeat(np.arange(len(counts)), counts)
            columns = [
                counts,
                np.bincount(doc, chars[codes], len(counts)).astype(np.int64),
                np.array([len(t.translate(None, NOT_SYMBOLS)) for t in raw], np.int64),
                np.array([repeated_lines(t) for t in raw], np.int64),
                repeated_words(codes, counts),
                shared.value.probabilities(table.rows(words)[codes], counts),
            ]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], [*names, "probability"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.withColumn("_counts", measure("text"))
        .withColumns({n: F.col(f"_counts.{n}") for n in [*names, "probability"]})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= keep_from))
        .drop("_counts")
    )
