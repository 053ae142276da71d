"""Language of each word and of whole texts, by a linear-chain conditional random field.

Words have features for themselves (a lexicon), their affixes and their n-grams; learned
transitions say how readily a text switches language. The forward-backward algorithm gives
each word's probability of each language. A text's language is the one with most words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.text import WordTable, prepare_session, coded_words, labelled_sample, ngram_buckets, word_buckets

BITS = 17
NGRAMS = (2, 3, 4)
SEQUENCE = 128  # words that are labelled together


def sequences_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every sequence, for texts laid end to end."""
    n = -(-counts // SEQUENCE)
    text = np.repeat(np.arange(len(counts)), n)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * SEQUENCE
    return np.repeat(np.cumsum(counts) - counts, n) + within, np.minimum(SEQUENCE, counts[text] - within)


class LanguageField:
    """The random field: hashed feature weights per language, and transitions."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((len(languages), 1 << BITS), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets, word indices and weights of all features; a word's n-grams share one unit."""
        buckets, owners = ngram_buckets(words, NGRAMS, BITS)
        share = 1 / np.maximum(1, np.bincount(owners, minlength=len(words)))
        return (
            np.concatenate([buckets, word_buckets(words, BITS)]),
            np.concatenate([owners, np.arange(len(words))]),
            np.concatenate([share[owners], np.full(len(words), 0.5)]),
        )

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Score of each language for each distinct word."""
        at, owner, value = self.features(words)
        return np.stack([np.bincount(owner, w[at] * value, len(words)) for w in self.weights], 1) if len(self.weights) else np.zeros((len(words), 0))

    def marginals(self, scores: np.ndarray, first: np.ndarray, size: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Each word's probability of each language. `scores` has a row per word in order; `pairs`,
        if given, gathers the expected number of each transition."""
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        e = np.exp(scores - scores.max(1, keepdims=True))
        move = np.exp(self.transitions)
        alpha, out = np.empty_like(e), np.empty_like(e)
        last = None
        live = [int(np.searchsorted(-size, -t)) for t in range(int(size.max(initial=0)))]
        for t, n in enumerate(live):
            at = first[:n] + t
            last = e[at] if t == 0 else e[at] * (last[:n] @ move)
            last /= last.sum(1, keepdims=True)
            alpha[at] = last
        beta = np.ones((len(first), e.shape[1]))
        for t in range(len(live) - 1, -1, -1):
            at = first[: live[t]] + t
            both = alpha[at] * beta[: live[t]]
            out[at] = both / both.sum(1, keepdims=True)
            if t:
                ahead = e[at] * beta[: live[t]]
                if pairs is not None:
                    joint = alpha[at - 1][:, :, None] * move * ahead[:, None]
                    pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
                back = ahead @ move.T
                beta[: live[t]] = back / back.sum(1, keepdims=True)
        return out

    def fit(self, texts: list[str], labels: list[str], steps: int = 40, rate: float = 0.5, most_words: int = 60) -> "LanguageField":
        """Learn from whole texts of one language each. Runs of up to `most_words` words of different texts
        are laid end to end, so that the transitions learn switches as well."""
        codes, words, counts = coded_words(pa.array(texts, pa.large_string()))
        if not len(codes) or len(self.languages) < 2:
            return self
        rng, begins = np.random.default_rng(5), np.cumsum(counts) - counts
        runs = [(b + i, min(most_words, n - i), y) for b, n, y in zip(begins, counts, labels, strict=True) for i in range(0, n, most_words)]
        runs = [runs[i] for i in rng.permutation(len(runs))]
        codes = codes[np.concatenate([np.arange(b, b + n) for b, n, _ in runs])]
        gold = np.repeat([self.languages.index(y) for _, _, y in runs], [n for _, n, _ in runs])
        first, size = sequences_of(np.array([len(codes)]))
        used, codes = np.unique(codes, return_inverse=True)
        at, owner, value = self.features([words[i] for i in used])
        K = len(self.languages)
        truth = np.zeros((len(codes), K))
        truth[np.arange(len(codes)), gold] = 1
        inside = np.ones(len(codes), bool)
        inside[first] = False
        moves = np.zeros((K, K))
        np.add.at(moves, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
        squares, move_squares = np.full(self.weights.shape, 1e-8), np.full((K, K), 1e-8)
        for _ in range(steps):
            scores = np.stack([np.bincount(owner, w[at] * value, len(used)) for w in self.weights], 1)
            expected = np.zeros((K, K))
            error = self.marginals(scores[codes], first, size, expected) - truth
            for k in range(K):
                g = np.bincount(at, np.bincount(codes, error[:, k], len(used))[owner] * value, 1 << BITS) / len(codes)
                squares[k] += g * g
                self.weights[k] -= rate * g / np.sqrt(squares[k])
            g = (expected - moves) / len(codes)
            move_squares += g * g
            self.transitions -= rate * g / np.sqrt(move_squares)
        return self


def fit_languages(docs: DataFrame, per_language: int = 400) -> LanguageField:
    """Fit on at most `per_language` texts of each non-null `lang` of `docs`."""
    sample = labelled_sample(docs, docs, "lang", per_language)
    return LanguageField(sorted({y for _, y in sample})).fit([t for t, _ in sample], [y for _, y in sample])


def _runs(best: np.ndarray, counts: np.ndarray, languages: list[str]) -> list[list[dict]]:
    out, start = [], 0
    for n in counts.tolist():
        own = best[start : start + n]
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), n] if n else [0]
        out.append([{"first_word": a, "words": b - a, "lang": languages[own[a]]} for a, b in zip(cuts, cuts[1:])])
        start += n
    return out


def label_languages(docs: DataFrame, model: LanguageField, spans: bool = False) -> DataFrame:
    """Add `lang_pred` and `score` to every row, and with `spans` also `lang_spans`: runs of words
    of one language (`first_word`, `words`, `lang`) for code-switched texts.

    `score` is the predicted language's share of the words, each counted by its probability. A text
    that is null or has no letter is `und` with score 0. Repeated rows stay; columns named like the
    new ones are replaced.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(model)  # of fixed size per language
    span_type = ", spans: array<struct<first_word: int, words: int, lang: string>>" if spans else ""

    @F.arrow_udf(f"struct<lang: string, score: double{span_type}>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field = shared.value
        table = WordTable(field.emissions)
        for texts in batches:
            codes, words, counts = coded_words(texts)
            if not field.languages or not len(codes):
                best, score, runs = ["und"] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
            else:
                chance = field.marginals(table.rows(words)[codes], *sequences_of(counts))
                doc = np.repeat(np.arange(len(counts)), counts)
                share = np.stack([np.bincount(doc, c, len(counts)) for c in chance.T], 1) / np.maximum(1, counts)[:, None]
                best, score = [field.languages[i] for i in share.argmax(1)], np.minimum(1, share.max(1))
                runs = _runs(chance.argmax(1), counts, field.languages) if spans else None
            columns = {"lang": pa.array(best, pa.string()), "score": pa.array(score)}
            if spans:
                item = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])
                columns["spans"] = pa.array(runs, pa.list_(item))
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    has_letter = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    out = docs.withColumn("_label", label("text")).withColumns({
        "lang_pred": F.when(has_letter, F.col("_label.lang")).otherwise("und"),
        "score": F.when(has_letter, F.col("_label.score")).otherwise(0.0),
    })
    return (out.withColumn("lang_spans", F.col("_label.spans")) if spans else out).drop("_label")
