"""Removal of lines that recur across documents, by a tree of line templates.

A line descends a tree of fixed depth: first by its number of tokens, then by its two
leading tokens. Tokens with a digit are variable fields. In a leaf, lines share a template
if at most a fifth of their tokens differ, wherever those stand, and at least half are equal text. Cut
into one part more than tokens may differ, two such lines have a part in common: parts are the
keys on which lines meet. Where many lines meet, they are told apart by pairs of smaller parts.
A line goes only if a like line stays. No leaf is ever gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from liftwise.llm.bit_table import bit_table, in_table
from liftwise.llm.text import prepare_session, release_kept, utf8
from liftwise.session import new_output_dir

LEADING = 2
VARIABLE_SHARE = 5  # at most one token in five differs
CROWD = 64  # where more lines than this meet, pairs of parts tell them apart
LONGEST_PAIRED = 2000  # bytes; the pairs of longer lines would be too many, and few such lines meet
DIGIT = re.compile(rb"[0-9]")
HIGH = re.compile(rb"[\xe0-\xf0]")  # first bytes of the characters below, and of others
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
UNSPACED = re.compile("[฀-႟ក-៿々-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")


def line_id(line: bytes) -> int:
    return xxh3_64_intdigest(line)


def masked_tokens(line: bytes) -> list[bytes]:
    """Tokens of a line, those with a digit replaced by a mark. Each character of a script without
    spaces is a token. A line that is mostly numbers has too little other text to know it by and keeps them."""
    if HIGH.search(line):
        line = UNSPACED.sub(r" \g<0> ", line.decode()).encode()
    tokens = line.split()
    if DIGIT.search(line):
        masked = [b"<*>" if DIGIT.search(t) else t for t in tokens]
        if 2 * masked.count(b"<*>") <= len(tokens):
            return masked
    return tokens


def leaf_of(masked: bytes) -> int:
    """The leaf of the tree to which a line descends: its number of tokens and the leading ones."""
    return xxh3_64_intdigest(b" ".join(masked.split(b" ", LEADING)[:LEADING]), masked.count(b" "))


def part_keys(masked: bytes) -> list[int]:
    """Keys of which two lines of one leaf share at least one if at most a fifth of their tokens differ."""
    tokens = masked.split(b" ")
    n = len(tokens)
    differing = n // VARIABLE_SHARE
    if not differing:
        return []
    ends = [0, *accumulate(len(t) + 1 for t in tokens)]
    if differing == 1:  # all but one token: few enough keys, and more telling than half a line
        return [xxh3_64_intdigest(masked[: ends[i]] + b"\n" + masked[ends[i + 1] :], n << 24 | i) for i in range(LEADING, n)]
    leading, rest = masked[: ends[LEADING]], n - LEADING
    cuts = [ends[LEADING + rest * i // (differing + 1)] for i in range(differing + 2)]
    return [xxh3_64_intdigest(leading + masked[a : b - 1], n << 24 | i & 0xFFFFFF) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def pair_keys(masked: bytes) -> list[int]:
    """Further keys for lines that meet too many others: pairs of smaller parts, of which like lines
    also share at least one."""
    tokens = masked.split(b" ")
    n = len(tokens)
    parts = n // VARIABLE_SHARE + 2
    ends = [0, *accumulate(len(t) + 1 for t in tokens)]
    cuts = [ends[LEADING + (n - LEADING) * i // parts] for i in range(parts + 1)]
    prints = [xxh3_64_intdigest(masked[a : b - 1], i) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    leaf = xxh3_64_intdigest(masked[: ends[LEADING]], n)
    return [xxh3_64_intdigest(b"%d %d" % pair, leaf) for pair in combinations(prints, 2)]


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _masked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_kept()
    for batch in batches:
        docs, masked = [], []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            found = {b" ".join(masked_tokens(line)) for line in text.split(b"\n")} - {b""}
            masked += found
            docs += [doc] * len(found)
        templates, leaves = (_signed([f(m) for m in masked]) for f in (xxh3_64_intdigest, leaf_of))
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), templates, leaves, pa.array(masked, pa.binary())], ["_doc", "_template", "_leaf", "_masked"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_kept()
    for batch in batches:
        docs, lines, templates = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            for line in set(text.split(b"\n")):
                tokens = masked_tokens(line)
                if tokens:
                    docs.append(doc)
                    lines.append(line_id(line))
                    templates.append(xxh3_64_intdigest(b" ".join(tokens)))
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), _signed(lines), _signed(templates)], ["_doc", "_line", "_template"])


def _keys(keys_of, table=None):
    """Keys of (`_template`, `_masked`) rows; with a table, only those it holds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys_of(masked) for masked in batch.column(1).to_pylist()]
            templates = np.repeat(batch.column(0).to_numpy(), [len(keys) for keys in found])
            keys = np.array([k for keys in found for k in keys], np.uint64)
            if table is not None:
                shared = in_table(keys, table.value)
                templates, keys = templates[shared], keys[shared]
            yield pa.RecordBatch.from_arrays([pa.array(templates), pa.array(keys.view(np.int64))], ["_template", "_key"])

    return find


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose ids are listed; null where there is no list."""
    out = []
    for text, ids in zip(utf8(texts), dropped.to_pylist(), strict=True):
        if ids is not None:
            gone = {i % (1 << 64) for i in ids}
            text = b"\n".join(x for x in text.split(b"\n") if line_id(x) not in gone).decode()
        out.append(text if ids is not None else None)
    return pa.array(out, pa.string())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written and read again: what was shuffled for them is then removed from disk."""
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _meeting(lines: DataFrame) -> DataFrame:
    """The rows whose `_key` others have too."""
    return lines.join(lines.groupBy("_key").count().where("count > 1").select("_key"), "_key", "left_semi")


def _in_shared_leaf(table):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(batch.column(2).to_numpy().view(np.uint64), table.value))).select([0, 1])

    return keep


def _met_lines(firsts: DataFrame) -> DataFrame:
    """(`_template`, `_key`) of the lines that meet others. Only leaves with several lines count.
    Keys are made twice: the first time only to learn which ones lines share, so that the many
    others are never moved."""
    send, schema = firsts.sparkSession.sparkContext.broadcast, "_template long, _key long"
    leaves = send(bit_table(firsts.groupBy("_leaf").count().where("count > 1"), "_leaf"))
    texts = firsts.select("_template", "_masked", "_leaf").mapInArrow(_in_shared_leaf(leaves), "_template long, _masked binary")
    shared = texts.mapInArrow(_keys(part_keys), schema).groupBy("_key").count().where("count > 1")
    found = _stored(texts.mapInArrow(_keys(part_keys, send(bit_table(shared, "_key"))), schema), "found-keys")
    met = _stored(_meeting(found), "met-lines")
    crowded = met.groupBy("_key").count().where(F.col("count") > CROWD).select("_key")
    several, many = F.size(F.split(F.col("_masked").cast("string"), " ")) >= 2 * VARIABLE_SHARE, met.join(crowded, "_key", "left_semi")
    long = texts.where(several & (F.octet_length("_masked") < LONGEST_PAIRED)).join(many.select("_template").distinct(), "_template", "left_semi")
    long = _stored(long, "crowded-lines")
    paired = _stored(long.mapInArrow(_keys(pair_keys), schema), "paired-keys")
    rest = met.join(crowded, "_key", "left_anti").unionByName(many.join(long.select("_template"), "_template", "left_anti").select("_template", "_key"))
    return _stored(rest.unionByName(_meeting(paired)), "parted-lines")


def _covered(firsts: DataFrame) -> DataFrame:
    """`_template` of the lines that are like a line of an earlier document that stays, from the
    distinct masked lines with the first document of each.

    In every round the lines of a key are compared with its first ones. A line that has been compared
    with all lines before it, and is like none that is still open, stays; only then do the lines like
    it go. The others go on, with more first lines in every round, until none is left.
    """
    left = _met_lines(firsts)
    texts = _stored(firsts.drop("_leaf").join(left.select("_template").distinct(), "_template", "left_semi"), "met-texts")
    left = left.join(texts.drop("_masked"), "_template")
    covered, heads_of_key = left.select("_template").limit(0), 4
    tokens = F.zip_with(F.split("_text", " "), F.split("_head_text", " "), lambda a, b: F.when(a != b, 0).when(a == "<*>", 1).otherwise(2))
    differing, same = F.size(F.filter("_tokens", lambda x: x == 0)), F.size(F.filter("_tokens", lambda x: x == 2))
    like = (differing * VARIABLE_SHARE <= F.size("_tokens")) & (2 * same >= F.size("_tokens"))
    while not left.isEmpty():
        place = F.row_number().over(Window.partitionBy("_key").orderBy("_first", "_template"))
        heads = _stored(left.withColumn("_place", place).where(F.col("_place") <= heads_of_key).drop("_place"), "line-heads")
        pairs = left.join(heads.select("_key", F.col("_template").alias("_head"), F.col("_first").alias("_head_first")), "_key")
        pairs = pairs.where("_head_first < _first").select("_template", "_head").distinct()
        pairs = pairs.join(texts.select("_template", F.col("_masked").cast("string").alias("_text")), "_template")
        pairs = pairs.join(texts.select(F.col("_template").alias("_head"), F.col("_masked").cast("string").alias("_head_text")), "_head")
        alike = _stored(pairs.withColumn("_tokens", tokens).where(like).select("_template", "_head"), "alike-lines")
        count = lambda rows, name: rows.groupBy("_template").agg(F.count(F.lit(1)).alias(name))
        compared = count(heads, "_ahead").join(count(left, "_keys"), "_template").where("_ahead = _keys").select("_template")
        stay = _stored(compared.join(alike, "_template", "left_anti"), "lines-kept")
        gone = alike.join(stay.withColumnRenamed("_template", "_head"), "_head", "left_semi").select("_template").distinct()
        covered = covered.unionByName(gone)
        left = _stored(_meeting(left.join(stay.unionByName(gone), "_template", "left_anti")), "lines-left")
        heads_of_key *= 4
    return covered.distinct()


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Cut from `text` every line whose template occurs in another document too.

    The document with the smallest `doc_id` keeps its line, so that each passage survives once and
    groups of copies don't vanish. All rows and columns stay; a text can become empty, and a null
    text stays null. Rows with the same `doc_id` count as one document; rows without one are told
    apart by their text. Keys are 64-bit hashes.
    """
    prepare_session(docs.sparkSession)
    columns = docs.columns
    docs = docs.select(F.struct(*columns).alias("_row"), "text", F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("_doc"))
    texts = docs.where(F.col("text").isNotNull()).select("_doc", "text")
    masked = texts.mapInArrow(_masked_lines, "_doc long, _template long, _leaf long, _masked binary")
    firsts = masked.groupBy("_template").agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"), F.min("_leaf").alias("_leaf"), F.min("_masked").alias("_masked"))
    firsts = _stored(firsts, "masked-lines")
    covered = _covered(firsts.drop("_last")).withColumn("_covered", F.lit(True))
    recurring = firsts.drop("_masked", "_leaf").join(covered, "_template", "left").where("_first < _last or _covered").drop("_last")
    lines = texts.mapInArrow(_lines, "_doc long, _line long, _template long").join(recurring, "_template")
    dropped = lines.where("_doc > _first or _covered").groupBy("_doc").agg(F.collect_set("_line").alias("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(_without(F.when(F.col("_dropped").isNotNull(), F.col("text")), "_dropped"))
    cut = docs.join(dropped, "_doc", "left").withColumn("text", text)
    return cut.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in columns])
