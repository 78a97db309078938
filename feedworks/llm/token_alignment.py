"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. An as-of merge keyed by document finds, for
the start of each token, the token of the other side that covers it; both directions
together are all overlaps. Where two overlapping tokens end at the same byte, a group
ends. Within a group every token of one side is linked with every token of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import saved
from feedworks.llm.token_totals import SPLIT

#: Bytes of text that are aligned at once; a longer text is aligned alone.
BYTES_AT_ONCE = 1 << 20
#: Groups with more links count each pair of token ids once, with its number of links.
LISTED_LINKS = 64
#: A table of so many id pairs is small enough to send to every executor (16 bytes a pair, twice that in memory).
SENT_PAIRS = 4_000_000

COLUMNS = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pairs array<bigint>, links array<bigint>"
)


class Tokens(NamedTuple):
    """Token ids of several texts, one after the other, with the text and end of each."""

    ids: np.ndarray
    text: np.ndarray
    end: np.ndarray


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters
    from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the contents of its JSON file.

    Its ids must follow the order of its merges, so that they serve as ranks.
    """

    def __init__(self, definition: bytes):
        import tiktoken

        parts = json.loads(definition)
        model, added = parts["model"], {t["content"] for t in parts["added_tokens"]}
        alphabet = byte_level_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text after a space."""
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A piece tokenizer with byte fallback from the contents of its model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = range(self._tokenizer.get_piece_size())
        self.bytes = [
            bytes([int(piece[3:-1], 16)]) if self._tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(pieces, self._tokenizer.id_to_piece(list(pieces)), strict=True)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; the tokenizer adds a space before it."""
        return self._tokenizer.encode(texts, num_threads=1)


def _merge(tokens: list[list[int]], kept: list[int], starts: np.ndarray, lengths: np.ndarray) -> Tokens:
    """The kept texts' tokens in one row of bytes, in which text i begins at starts[i]."""
    sizes = [len(tokens[i]) for i in kept]
    ids = np.fromiter(chain.from_iterable(tokens[i] for i in kept), np.int64, sum(sizes))
    text = np.repeat(np.arange(len(kept)), sizes)
    # Texts follow each other without gaps, so the ends are a running sum.
    return Tokens(ids, text, starts[0] + np.cumsum(lengths[ids]))


def groups_of(a: Tokens, b: Tokens, lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group that each token belongs to, for both sides."""
    frame = lambda t, lengths, name: pd.DataFrame(
        {"text": t.text, "start": t.end - lengths[t.ids], name: np.arange(len(t.ids))}
    )
    left, right = frame(a, lengths_a, "a"), frame(b, lengths_b, "b")
    covering_b = pd.merge_asof(left, right, on="start", by="text")
    covering_a = pd.merge_asof(right, left, on="start", by="text")
    width = len(b.ids)
    overlaps = np.concatenate([
        covering_b["a"].to_numpy() * width + covering_b["b"].to_numpy(),
        covering_a["a"].to_numpy() * width + covering_a["b"].to_numpy(),
    ])
    # Both halves are in order already, which a stable sort makes use of.
    overlaps.sort(kind="stable")
    overlaps = overlaps[np.r_[True, overlaps[1:] != overlaps[:-1]]]
    at_a, at_b = overlaps // width, overlaps % width
    last = a.end[at_a] == b.end[at_b]
    group = np.cumsum(last) - last
    group_a, group_b = np.empty(len(a.ids), np.int64), np.empty(width, np.int64)
    group_a[at_a], group_b[at_b] = group, group
    return group_a, group_b


def _group_texts(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, texts: int) -> list[str]:
    """Each text's groups as 'a1,a2|b1;a3|b2': ids of both sides in order."""
    ends = lambda group: np.r_[group[1:] != group[:-1], True]
    words = np.empty(len(a.ids) + len(b.ids), object)
    counts_a, counts_b = np.bincount(group_a), np.bincount(group_b)
    before_b = np.cumsum(counts_b) - counts_b
    for side, group, place, close in (
        (a, group_a, np.arange(len(a.ids)) + before_b[group_a], "|"),
        (b, group_b, np.arange(len(b.ids)) + np.cumsum(counts_a)[group_b], ";"),
    ):
        seen, number = np.unique(side.ids, return_inverse=True)
        last = ends(group)
        for chosen, mark in ((last, close), (~last, ",")):
            words[place[chosen]] = np.array([f"{i}{mark}" for i in seen.tolist()], object)[number[chosen]]
    cuts = np.cumsum(np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts))
    return ["".join(words[s:e].tolist())[:-1] for s, e in zip([0, *cuts[:-1]], cuts, strict=True)]


def _id_counts(ids: np.ndarray, group: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, times) in order of group; large groups list each id once."""
    many = large[group]
    if not many.any():
        return group, ids, np.ones(len(ids), np.int64)
    width = int(ids.max()) + 1
    keys, times = np.unique(group[many] * width + ids[many], return_counts=True)
    found = np.r_[group[~many], keys // width]
    order = np.argsort(found, kind="stable")
    return found[order], np.r_[ids[~many], keys % width][order], np.r_[np.ones((~many).sum(), np.int64), times][order]


def _links(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, id pair) in order of text, with the number of links of each."""
    large = np.bincount(group_a) * np.bincount(group_b) > LISTED_LINKS
    in_a, ids_a, times_a = _id_counts(a.ids, group_a, large)
    in_b, ids_b, times_b = _id_counts(b.ids, group_b, large)
    sizes_b = np.bincount(in_b)
    repeats = sizes_b[in_a]
    left = np.repeat(np.arange(len(in_a)), repeats)
    within = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    right = (np.cumsum(sizes_b) - sizes_b)[in_a[left]] + within
    text = np.empty(len(large), np.int64)
    text[group_a] = a.text
    width_a, width_b = int(ids_a.max()) + 1, int(ids_b.max()) + 1
    keys = (text[in_a[left]] * width_a + ids_a[left]) * width_b + ids_b[right]
    if large.any():
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], (times_a[left] * times_b[right])[order]
    else:
        keys.sort()
        times = np.ones(len(keys), np.int64)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    times = np.add.reduceat(times, first)
    keys = keys[first]
    ids = keys % (width_a * width_b)
    return keys // (width_a * width_b), (ids // width_b << 32) | ids % width_b, times


def _align(texts: list[str | None], a: ByteLevelTokenizer, b: PieceTokenizer,
           lengths_a: np.ndarray, lengths_b: np.ndarray) -> pa.RecordBatch:
    """One row of `COLUMNS` for each text."""
    present = [i for i, t in enumerate(texts) if t]
    tokens_a, tokens_b = a.encode([texts[i] for i in present]), b.encode([texts[i] for i in present])
    kept, sizes = [], []
    for at, i in enumerate(present):
        whole = b" " + texts[i].encode()
        if all(b"".join(map(side.bytes.__getitem__, tokens[at])) == whole for side, tokens in ((a, tokens_a), (b, tokens_b))):
            kept.append(at)
            sizes.append(len(whole))
    rows = np.array([present[at] for at in kept], np.int64)
    zeros = lambda: np.zeros(len(texts), np.int64)
    n_a, n_b, n_groups, n_links, found = zeros(), zeros(), zeros(), zeros(), zeros()
    groups = [""] * len(texts)
    pairs, links = np.empty(0, np.int64), np.empty(0, np.int64)
    if kept:
        starts = np.array([0, *accumulate(sizes)][:-1])
        left, right = _merge(tokens_a, kept, starts, lengths_a), _merge(tokens_b, kept, starts, lengths_b)
        group_a, group_b = groups_of(left, right, lengths_a, lengths_b)
        n_a[rows], n_b[rows] = np.bincount(left.text), np.bincount(right.text)
        text_of_group = np.empty(group_a[-1] + 1, np.int64)
        text_of_group[group_a] = left.text
        n_groups[rows] = np.bincount(text_of_group)
        np.add.at(n_links, rows[text_of_group], np.bincount(group_a) * np.bincount(group_b))
        for row, text in zip(rows, _group_texts(left, right, group_a, group_b, len(kept)), strict=True):
            groups[row] = text
        text, pairs, links = _links(left, right, group_a, group_b)
        found[rows] = np.bincount(text)
    offsets = pa.array(np.r_[0, np.cumsum(found)].astype(np.int32))
    arrays = [pa.array(x) for x in (n_a, n_b, n_groups, n_links, groups)]
    arrays += [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, links)]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in COLUMNS.split(", ")])


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows with at most BYTES_AT_ONCE, or of one row."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > BYTES_AT_ONCE:
            yield start, i - start
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes) - start


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Token groups of every text: doc_id and `COLUMNS`.

    `docs` needs doc_id and text. `byte_level` is the JSON file of a byte-level BPE
    tokenizer (a), `pieces` the model file of a piece tokenizer with byte fallback (b); the
    driver reads them and sends them along with the tasks. Both encode the text after one
    space, without special tokens. `groups` lists the ids of both sides by group,
    'a1,a2|b1;a3|b2'. `pairs` holds each linked pair of ids once, as a * 2^32 + b, and
    `links` how often the text links it.

    NULL and empty texts, and those that either tokenizer changes, have no tokens: their
    numbers are 0, `groups` and the arrays empty. Every row gives one row.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        definitions = a.read(), b.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelTokenizer(definitions[0]), PieceTokenizer(definitions[1])
        lengths = [np.array([len(x) for x in t.bytes]) for t in (a, b)]
        for batch in batches:
            texts = batch["text"]
            sizes = pc.binary_length(texts).fill_null(0).to_pylist()
            for start, length in _slices(sizes):
                part = _align(texts.slice(start, length).to_pylist(), a, b, *lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, length), *part.columns], ["doc_id", *part.schema.names]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {COLUMNS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked: (pair, count, best).

    `best` marks the pairs of an id of the first tokenizer that the most texts have.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    same = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same))


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well two tokenizers agree on each text, and how usual its links are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most
    frequent one of its first id, ties included), count_sum (over the links, the number of
    texts with the same pair) and groups_sha256, '' for texts without tokens. See
    `align_tokens` for NULL, empty and changed texts.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = ("n_a", "n_b", "n_groups", "n_links")
    rows = saved(
        align_tokens(docs, byte_level, pieces)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", *counts, digest, "pairs", "links"),
        "token-groups",
    )
    known = saved(pair_counts(rows), "token-pairs")
    if known.count() <= SENT_PAIRS:
        known = F.broadcast(known)
    usual = (
        rows.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
        .join(known, "pair").groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
             F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    )
    none = F.lit(0).cast("bigint")
    return rows.join(usual, "row", "left").select(
        "doc_id", *counts, F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
