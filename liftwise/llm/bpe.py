"""Byte-level BPE encoding and decoding.

For every prefix of a piece of text, a BPE encoding has exactly one possible last token.
Storing that token per prefix makes encoding a single left-to-right pass: the last token
of a longer prefix is the one whose predecessor (the last token of the prefix it leaves)
could really stand before it. The table also gives exact appends (continue the pass) and
cheap edits (keep the prefixes before the edit).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from liftwise.llm.text import KEPT, prepare_session

BATCH_BYTES = 2 << 20  # ids and decoded bytes stand beside a batch's texts
LONG_TEXT = 1 << 18  # characters from which matches are taken one by one and not listed
# The split pattern that belongs to the vocabulary's rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PrefixEncoder:
    """Encodes byte strings with BPE ranks by last tokens of prefixes."""

    def __init__(self, ranks: dict[bytes, int], cache_size: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.found.add_word(token.decode("latin-1"), (rank, len(token)))
        self.found.make_automaton()
        self.cache_size = cache_size
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.valid: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one; a single byte has itself twice.
        They are found by replaying the merges of the token's own bytes."""
        found = self.halves.get(token)
        if found is None:
            parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            found = (self.ranks[parts[0]], self.ranks[parts[-1]])
            self.halves[token] = found
        return found

    def follows(self, left: int, right: int) -> bool:
        """Whether BPE, given the bytes of both tokens, yields just these two tokens.

        It undoes the merges on either side of the border, latest first. If two parts that
        meet at the border merge earlier than the merges undone so far, BPE would have
        joined them, so the pair can't stand.
        """
        key = left << 32 | right
        known = self.valid.get(key)
        if known is None:
            limit, tokens, ranks = 1 << 62, self.tokens, self.ranks
            known = True
            while True:
                if ranks.get(tokens[left] + tokens[right], 1 << 62) < limit:
                    known = False
                    break
                # Equal ranks: the left one merges first, so the right one is undone first.
                parts_left, parts_right = len(tokens[left]) > 1, len(tokens[right]) > 1
                if parts_left and (left > right or not parts_right):
                    limit, left = left, self._halves(left)[1]
                elif parts_right:
                    limit, right = right + 1, self._halves(right)[0]
                else:
                    break
            if len(self.valid) > 2 * self.cache_size:
                self.valid.clear()
            self.valid[key] = known
        return known

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Last token of every prefix of `data`, where `last` has those of its first
        `len(last)` bytes: an exact append. The automaton finds all tokens in the bytes, longest
        first at each end; the first that fits is the only one."""
        follows = self.follows
        for end, (token, size) in self.found.iter(data.decode("latin-1"), max(0, len(last) - self.longest + 1)):
            if end == len(last) and (end + 1 == size or follows(last[end - size], token)):
                last.append(token)
        if len(last) != len(data):
            raise ValueError(f"no token ends at byte {len(last)}: the ranks lack single bytes")
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding itself, read from the last token backwards."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        found = self.pieces.get(piece)
        if found is None:
            data = piece.encode("utf-8")
            whole = self.ranks.get(data)
            found = (whole,) if whole is not None else tuple(self.walk(self.extend([], data)))
            if len(self.pieces) > self.cache_size:
                self.pieces.clear()
            if len(data) <= 64:
                self.pieces[piece] = found
        return found

    def encode(self, text: str, pattern: regex.Pattern) -> list[int]:
        """Token ids of a text, each match of the pattern encoded separately."""
        known, piece, out = self.pieces.get, self.piece, []
        matches = pattern.findall(text) if len(text) < LONG_TEXT else map(regex.Match.group, pattern.finditer(text))
        for x in matches:
            out += known(x) or piece(x)
        return out

    def edit(
        self, text: str, matches: list[tuple[int, tuple[int, ...]]], start: int, end: int, new: str, pattern: regex.Pattern
    ) -> tuple[str, list[tuple[int, tuple[int, ...]]]]:
        """Replace `text[start:end]` by `new` and encode again only near the edit.

        `matches` holds (offset, ids) per match, as `matches_of` gives them. Matches that end
        more than one character before the edit stand, since the pattern looks no further
        ahead; after the edit, the old matches hold from the first border both have.
        """
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        keep = 0
        while keep + 1 < len(matches) and matches[keep + 1][0] < start:
            keep += 1
        # A run of white space depends on the character after it, so one more match is redone.
        keep = max(0, keep - 1) if matches else 0
        out = matches[:keep]
        at = matches[keep][0] if matches else 0
        later = {offset + shift: i for i, (offset, _) in enumerate(matches) if offset >= end}
        while at < len(edited):
            if at >= start + len(new) and at in later:
                return edited, out + [(offset + shift, ids) for offset, ids in matches[later[at] :]]
            found = pattern.match(edited, at)
            out.append((at, self.piece(found.group())))
            at = found.end()
        return edited, out

    def matches_of(self, text: str, pattern: regex.Pattern) -> list[tuple[int, tuple[int, ...]]]:
        """Offset and ids of every match, the state that `edit` works on."""
        return [(m.start(), self.piece(m.group())) for m in pattern.finditer(text)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(file_name: str) -> PrefixEncoder:
    """One encoder per worker process, kept with its caches from task to task."""
    if file_name not in KEPT:
        KEPT.clear()
        KEPT[file_name] = PrefixEncoder(read_ranks(SparkFiles.get(file_name)))
    return KEPT[file_name]


@lru_cache(maxsize=2)
def _tokens(file_name: str) -> dict[int, bytes]:
    """Bytes of every token: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(SparkFiles.get(file_name)).items()}


def _share(docs: DataFrame, ranks_path: str) -> str:
    """Send the vocabulary file (about a megabyte) to every executor once."""
    prepare_session(docs.sparkSession, BATCH_BYTES)
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add `token_ids` (array of int) for the whole `text` of every row.

    Null and empty texts have no ids. Rows, repeated ones included, and all other columns stay
    as they are; a column named `token_ids` is replaced.
    """
    name = _share(docs, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, split = _encoder(name), regex.compile(pattern)
        for texts in batches:
            ids, ends = [], [0]
            for text in texts.to_pylist():
                ids.append(np.array(encoder.encode(text or "", split), np.int32))
                ends.append(ends[-1] + len(ids[-1]))
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return docs.withColumn("token_ids", encode("text"))


def decode_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded` (binary), the bytes that `token_ids` stand for. Null ids give null; an id
    outside the vocabulary fails."""
    name = _share(docs, ranks_path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = _tokens(name)
        return pa.array([b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None for x in lists], pa.binary())

    return docs.withColumn("decoded", decode("token_ids"))


@F.arrow_udf(StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, written as little-endian unsigned 32-bit integers."""
    from hashlib import sha256

    return pa.array([sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() if x.is_valid else None for x in lists], pa.string())
