"""Corpus operators against brute force, round trips and known answers. All texts are made up."""

import tracemalloc
import gzip
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from liftwise.llm import bpe, language, licenses, line_templates, quality, simhash, string_tiling, suffix_tree, text, toxicity, warc

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "a", "Zeile eins\nZeile zwei", "naïve café 😀 №5 \x1c x", "word " * 3000, "x" * 5000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, "kept") for i, t in enumerate(ODD)] + [(1, "", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_encoding_matches_tiktoken_and_decodes(spark, odd):
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(odd, RANKS), RANKS).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert r["token_ids"] == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_appends_and_edits_equal_a_new_encoding():
    encoder, pattern, rng = bpe.PrefixEncoder(bpe.read_ranks(RANKS)), regex.compile(bpe.SPLIT_PATTERN), random.Random(1)
    whole = b"unbelievable   internationalisation"
    assert encoder.extend(encoder.extend([], whole[:9]), whole) == encoder.extend([], whole)
    text = "It's  a test,   isn't it? 123 go "
    matches = encoder.matches_of(text, pattern)
    for _ in range(300):
        a, b = sorted(rng.choices(range(len(text) + 1), k=2))
        b = min(b, a + 4)
        text, matches = encoder.edit(text, matches, a, b, "".join(rng.choices("ab' \n1?", k=rng.randrange(5))), pattern)
        assert matches == encoder.matches_of(text, pattern)


@pytest.mark.parametrize("task", [line_templates._masked_lines, line_templates._lines])
def test_line_tasks_free_what_earlier_tasks_kept(task):
    text.KEPT["made up"] = 1
    assert not list(task(iter([]))) and not text.KEPT


def test_long_words_need_no_more_memory_than_short_ones():
    """Made-up words as long as paragraphs, as texts without spaces have them."""
    words = [b"%d" % i + b"\xe4\xb8\xad" * 20_000 for i in range(100)]
    table = text.WordTable(toxicity.ToxicityNetwork().vectors)
    tracemalloc.start()
    try:
        rows = table.rows(words)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    assert (rows[[3, 70]] == toxicity.ToxicityNetwork().vectors([words[3], words[70]])).all()


def test_toxicity_separates_and_handles_odd_rows(spark, odd):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("sun moon tree lake stone bird".split(), k=60)) for _ in range(200)]
    labels = [i % 2 for i in range(200)]
    texts = [t.replace("sun", "vileword", 1) if y else t for t, y in zip(texts, labels)]
    model = toxicity.ToxicityNetwork().fit(texts, labels)
    rows = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) > 0.95
    scored = toxicity.score_toxicity(odd, model).collect()
    assert len(scored) == len(ODD) + 1 and all(0 <= r["score"] <= 1 for r in scored)


def test_network_gradients_match_differences():
    net, rng = toxicity.ToxicityNetwork(), np.random.default_rng(3)
    net.net = {k: v.astype(np.float64) for k, v in net.net.items()}
    x, there, y = rng.standard_normal((5, toxicity.INPUTS, 3)), np.arange(5)[:, None] < np.array([5, 3, 1]), np.array([1.0, 0, 1])
    loss = lambda: float(np.mean(np.log1p(np.exp(-(2 * y - 1) * net.forward(x, there)))))
    found, _ = net.gradients(x, there, y)
    for name in ("Wf", "Ub", "A", "o"):
        at = tuple(0 for _ in net.net[name].shape)
        before = net.net[name][at]
        net.net[name][at] = before + 1e-2
        up = loss()
        net.net[name][at] = before - 1e-2
        assert abs((up - loss()) / 2e-2 - found[name][at]) < 1e-3
        net.net[name][at] = before


def test_full_texts_headers_and_tags_are_recognised(spark):
    """The files are made up for the test; the licence texts are real."""
    texts = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    commented = lambda text, mark: "".join(f"{mark} {line}\n" for line in text.split("\n"))
    header = next(text for name, text in licenses.NOTICES if name == "GPL-3.0" and text.startswith("This program"))
    want = {f"{name}/LICENSE": (name, text) for name, text in texts.items()} | {
        "tag.py": ("MIT", "# SPDX-License-Identifier: MIT\nx = 1"),
        "later.c": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        "header.py": ("GPL-3.0", commented(header.replace(", either", ",\neither"), "#") + "import os\n"),
        "opening.txt": ("GPL-3.0", texts["GPL-3.0"][:900]),
        "bsd.c": ("BSD-2-Clause", commented(texts["BSD-2-Clause"].replace("The Regents of the University of California", "2020 A. Person"), " *") + "int main() { return 0; }\n" * 60),
        "prose.txt": (None, "The license of the program was released to the public.\n\nYou may copy it under terms."),
        "other.txt": (None, "SPDX-License-Identifier: Unknown"),
    }
    files = spark.createDataFrame([(path, text) for path, (_, text) in want.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    assert found == {path: name for path, (name, _) in want.items()}
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain"), ("a/b/c/y.txt", None), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("z.txt", "x\nThis work is licensed under the GNU General Public License, version 3."), ("q/w.txt", ""), (None, "plain"),
    ]
    got = {r["path"]: (r["license"], r["basis"]) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "notice"), "a/x.txt": ("MIT", "inherited"), "a/b/c/y.txt": ("Apache-2.0", "inherited"), "a/b/LICENSE": ("Apache-2.0", "notice"),
        "z.txt": ("GPL-3.0", "notice"), "q/w.txt": (None, None), None: (None, None),
    }


def test_recurring_lines_stay_once(spark, odd, empty):
    rows = [(1, "Page 3 of the long report\nown words of the first one"), (2, "Page 14 of the long report\nshort"), (3, "nothing shared by this other text"), (4, None)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "short", 3: rows[2][1], 4: None}
    assert line_templates.drop_recurring_lines(odd).count() == len(ODD) + 1
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_short_lines_and_unspaced_scripts_recur(spark):
    """All lines are made up for the test."""
    rows = [
        (1, "All rights reserved.\n42\nPage 3\n本网站的所有内容均受版权保护未经许可不得转载"),
        (2, "All rights reserved.\n43\nPage 14\n本网站的所有内容均受版权保护未经同意不得转载\nown"),
    ]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "43\nown"}


def test_templates_vary_anywhere_in_a_line(spark):
    """Lines are made up; the result is compared with all pairs."""
    rng = random.Random(6)
    lines = ["Posted on by Anna Smith in the general news section", "Posted on by John Brown in the general news section"]
    for _ in range(40):
        words = rng.choices("abcdefgh", k=rng.randrange(5, 40))
        for _ in range(4):
            lines.append(" ".join(rng.choice("xyz") if i > 1 and rng.random() < 0.12 else w for i, w in enumerate(words)))
    like = lambda a, b: len(a) == len(b) and a[:2] == b[:2] and 5 * sum(x != y for x, y in zip(a, b)) <= len(a)
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    left = {r["doc_id"]: r["text"].split() for r in got if r["text"]}
    assert 1 not in left
    assert not [(i, j) for i in left for j in left if i < j and like(left[i], left[j])]
    assert all(i in left or any(like(lines[i].split(), left[j]) for j in left if j < i) for i in range(len(lines)))


def test_lines_go_only_if_a_like_line_stays(spark):
    """Made-up lines: numbers alone, mostly numbers, and a chain in which each is like the next."""
    cut = lambda rows: [r["text"] for r in sorted(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, _dropped int, _doc int")).collect())]
    chain = ["s t a b c d e f g h", "s t X Y c d e f g h", "s t X Y Z W e f g h", "s t X Y Z W U V g h"]
    apart = ["1 2 3 4 5", "6 7 8 9 10", "total 1 2 3 4 5", "total 6 7 8 9 10"]
    assert cut([(i, t, i, i) for i, t in enumerate(chain)]) == [chain[0], "", chain[2], ""]
    assert cut([(i, t, i, i) for i, t in enumerate(apart)]) == apart


def test_many_lines_with_a_part_in_common(spark):
    """Made-up lines that share five tokens of twelve, and a few that share all but one."""
    rng = random.Random(9)
    rows = ["a long line about it " + " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}x" for _ in range(7)) for _ in range(600)]
    rows += [r.rsplit(" ", 1)[0] + " other" for r in rows[:20]]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if not r["text"]} == set(range(600, 620))


def test_suffix_tree_scores(spark, odd, empty):
    got = suffix_tree.score_texts(odd, F.lit(True)).collect()
    counts = Counter(w for t in [*ODD, ""] for w in [*(t or "").encode().lower().split(), b"\n"])
    total = sum(counts.values())
    assert len(got) == len(ODD) + 1
    assert all(r["train_tokens"] == total and r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in got)
    only = next(r for r in got if r["doc_id"] is None)
    assert only["base_score"] == pytest.approx(np.log10((counts[b"a"] + 1) * (counts[b"\n"] + 1)) - 2 * np.log10(total + len(counts) + 1))
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=120)) for _ in range(30)]
    texts = base + [t + " z" for t in base for _ in range(3)]
    prints = [simhash.fingerprint(t.encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 3).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
    assert simhash.near_duplicates(odd, 3, 3).count() == len(ODD) + 1
    assert simhash.near_duplicates(empty, 3, 3).count() == 0


def test_languages_of_mixed_texts(spark, odd, empty):
    one, two = "the house and the garden are with them ", "der garten und das haus sind bei ihnen "
    model = language.LanguageField(["de", "en"]).fit([one * 5, two * 5] * 20, ["en", "de"] * 20)
    docs = spark.createDataFrame([(1, one * 9 + two * 4), (2, two), (3, "12 34"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.label_languages(docs, model, spans=True).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert [s["lang"] for s in got[1]["lang_spans"]] == ["en", "de"]
    assert language.label_languages(odd, model).count() == len(ODD) + 1
    assert language.label_languages(empty, language.fit_languages(empty)).count() == 0


def test_languages_are_learned_from_whole_texts():
    """Texts are made up: German ones open with a long English header."""
    one, two = "the house and the garden are with them ", "der garten und das haus sind bei ihnen "
    model = language.LanguageField(["de", "en"]).fit([one * 40, one * 40 + two * 200] * 10, ["en", "de"] * 10)
    assert (model.emissions([b"haus", b"ihnen"]) @ [1, -1] > 1).all()


def test_quality_counts(spark, odd):
    text = "a b c a b c\n# one\n# one\n\n"
    row = quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), quality.QualityModel()).first()
    assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 14, 2, 1, 6]
    assert row["base_failed"] and not row["kept"]
    assert quality.judge_quality(odd, quality.QualityModel()).count() == len(ODD) + 1


def test_reordered_benchmark_items_are_leaks(spark, odd):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, "x y SIX seven, eight nine ten and one two three four five!"), (2, "one two three four five and no more"), (3, None)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in string_tiling.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert [(x["item_id"], x["coverage"]) for x in got[1]] == [(7, 1.0)] and got[2] == [] and got[3] == []
    assert string_tiling.find_leaks(odd, items).count() == len(ODD) + 1


def test_archives_survive_damage(spark, tmp_path):
    long = "ä" * 800
    pages = spark.createDataFrame([(1, "http://a/", long), (2, None, long), (3, "http://c/\n", None), (4, "http://d/", "WARC/1.1\r\n inside")], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), str(tmp_path / "w"))
    rows = {r["record_id"]: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == 4 and rows["<urn:x-page:1>"]["refers_to"] == "<urn:x-page:2>" and rows["<urn:x-page:1>"]["payload_bytes"] == 1600
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    records = list(warc.read_records(data))
    at = records[1]["offset"] + records[1]["length"] - 100
    damaged = data[:at] + b"made-up damage" + data[at + 20 :]  # corrupts the second record
    found = list(warc.read_records(damaged))
    assert [r["record_type"] == "gap" for r in found] == [False, True, False, False]
    assert sum(r["length"] for r in found) == len(damaged)
    members = [gzip.compress(data[r["offset"] : r["offset"] + r["length"]]) for r in records]
    members[1] = members[1][:30] + b"\0\0\0\0" + members[1][34:]
    assert [r["record_type"] == "gap" for r in warc.read_records(b"".join(members))] == [False, True, False, False]


def test_samples_are_bounded_and_models_fit_in_a_task(spark):
    """Texts and labels are made up for the test; an id that repeats counts once."""
    docs = spark.createDataFrame([(i % 900, f"word{i % 7} you awful fool" if i % 900 % 3 == 0 else f"word{i % 7} fine day") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    sample = text.labelled_texts(docs, labels, "toxic", 100).collect()
    assert sorted(r["label"] for r in sample) == [0] * 100 + [1] * 100
    assert all(r["label"] == (r["doc_id"] % 3 == 0) for r in sample) and len({r["doc_id"] for r in sample}) == 200
    model = toxicity.fit_toxicity(docs, labels, 100)
    wrong = toxicity.score_toxicity(docs, model).where("predicted != int(doc_id % 3 = 0)").count()
    assert wrong == 0
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).select("score").distinct().count() == 1


def test_toxicity_tasks_release_what_the_worker_kept():
    text.KEPT["vocabulary"] = object()
    rows = pa.record_batch([pa.array([1, 2]), pa.array(["a b", "c d"]), pa.array([0, 1])], ["doc_id", "text", "label"])
    assert len(list(toxicity._fit_in_task(iter([rows])))) == 1 and not text.KEPT
