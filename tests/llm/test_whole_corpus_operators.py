"""Manifests, phrases and similarity groups against brute force. All texts are made up."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.llm import jaccard_join, merkle, phrases

ODD = [None, "", " \t\n", "a", "A b", "a  b", "Ünï code 中文", "word " * 3000, "x" * 5000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def rows():
    """Documents with near copies, repeated phrases, odd texts and a repeated row."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    out = [(i, t, "en" if i % 2 else None) for i, t in enumerate(ODD)]
    for i in range(100, 160):
        words = rng.choices(vocabulary, k=rng.randrange(4, 90))
        for copy in range(3):
            changed = [rng.choice(vocabulary) if rng.random() < 0.02 * copy else w for w in words]
            out.append((i * 10 + copy, " ".join(changed).replace("w7 ", "New York, w7 ").replace("w9", "w9."), rng.choice(["de", "en"])))
    return out + out[-1:]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = [(*r, 0, "x", "y") for r in rows]
    return spark.createDataFrame(clashing, "doc_id long, text string, lang string, position int, member string, path string")


def shingles(text, size):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_similar_documents_match_all_pairs(docs, rows):
    sets, group = [shingles(t, 5) for _, t, _ in rows], [r[0] for r in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], len(s), g) for r, s, g in zip(rows, sets, group))
    assert len(set(group)) < len(set(r[0] for r in rows)) - 20


@pytest.mark.parametrize("fanout", [2, 8])
def test_every_proof_leads_to_the_root(docs, rows, fanout):
    digest = lambda text: sha256(text.encode()).hexdigest()
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.manifest(leaves, "doc_id", "lang", "leaf", fanout)
    proved = got.select("doc_id", "leaf", "subroot", "root", merkle.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()

    def root(level):
        while len(level) > 1:
            level = [digest("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
        return level[0]

    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(lang, []).append(digest(coded(doc_id) + coded(text)))
    subroots = [root(trees[lang]) for lang in sorted(trees, key=lambda x: (x is not None, x or ""))]
    assert {r["root"] for r in proved} == {r["folded"] for r in proved} == {root(subroots)}
    assert {r["subroot"] for r in proved} == set(subroots) and len(proved) == len(rows)
    assert got.columns == [*[c for c in leaves.columns if c != "path"], "subroot", "root", "path"]


def test_phrase_counts_match_text(docs, rows):
    counts = {}
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            for size in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    got = {(r["lang"], r["phrase"]): r["f"] for r in phrases.count_phrases(docs, 5).where("size > 0").collect()}
    assert got == {(lang, phrase): n for lang, c in counts.items() for phrase, n in c.items() if n >= 5}
    best = phrases.mine_phrases(docs, min_count=5, keep=3).collect()
    assert max(r["rank"] for r in best) == 3 and "new york" in {r["phrase"] for r in best}


def test_colliding_fingerprints_are_told_apart():
    words = phrases.Words("en", [b"a b c d a b"])
    at, prints = words.runs(2)
    texts, counts = words.materialise(at, prints * 0, 2)
    assert dict(zip(texts, counts.tolist())) == {"a b": 2, "b c": 1, "c d": 1, "d a": 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert jaccard_join.similar_documents(none).count() == 0
    assert phrases.mine_phrases(none, 30, 2000).count() == 0
    assert merkle.manifest(none.withColumn("leaf", merkle.row_digest(F.col("text"))), "doc_id", "lang", "leaf").count() == 0


def test_parity_bits_differ_by_no_more_than_the_sets():
    rng = np.random.default_rng(5)
    for own in (0, 3, 40, 400):
        common = rng.integers(0, 2**63, 300, np.uint64)
        a, b = (np.unique(np.concatenate([common, rng.integers(0, 2**63, own, np.uint64)])) for _ in range(2))
        bits = int(np.bitwise_count(jaccard_join.parity_bits(a) ^ jaccard_join.parity_bits(b)).sum())
        assert bits <= len(np.setxor1d(a, b)) and (bits > 0) == (own > 0)


def test_sets_that_share_rare_members_only_are_told_apart_before_they_are_compared(spark):
    """Each text has a common half and a half of its own, so all share members and none are alike."""
    made_up = [(i, " ".join([f"c{k}" for k in range(70)] + [f"t{i}-{k}" for k in range(70)])) for i in range(30)]
    sets = [np.array(s) for s in jaccard_join.shingle_sets([t.encode() for _, t in made_up], 5)]
    rows = [(i, len(s), jaccard_join.parity_bits(s).tolist()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set long, n long, bits array<long>")
    heads = table.select(*[F.col(c).alias(f"head_{c}") for c in table.columns])
    pairs = table.crossJoin(heads).where(jaccard_join._may_be_alike(80))
    assert pairs.where("set = head_set").count() == 30 and pairs.where("set != head_set").count() == 0
