"""Exact similarity join of documents on their word n-grams, by grouped prefixes.

Two sets with a Jaccard similarity of at least `similarity` must share one of their
first few n-grams (their prefixes) in any fixed order. The order here puts rare n-grams
first, so passages that many documents quote hardly ever bring two documents together.

Documents with equal sets are collapsed into one. Sets with equal prefixes and sizes, and
sets that agree on most of a few random picks, are compared with one leader each and form
a group if they are similar; so thousands of near copies make one group, not millions of
pairs. Groups that share an n-gram early enough in their prefixes are compared by their
leaders. Jaccard distance obeys the triangle inequality, so only groups whose leaders are
close can hold similar members. These are expanded, and each pair of their members is
verified on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import LOWER_ASCII, saved, values
from feedworks.llm.linking import components

#: Cells of the table that estimates how many documents hold an n-gram.
CELLS = 1 << 18

#: Cells of the table that tells which documents' texts are needed.
ID_CELLS = 1 << 20
#: Random picks from each set; similar sets agree on most of them.
PICKS = 6

_SETS_DDL = "doc_id {id}, n_ngrams bigint, signature binary, prefix array<bigint>, picks array<bigint>"


class WordHashes(dict):
    """Hashes of words, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    A text with fewer than `n` words has one n-gram, all its words; no words, none.
    """
    words = text.translate(LOWER_ASCII).split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        grams = (grams ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _cell_counts(docs: DataFrame, n: int) -> np.ndarray:
    """For each cell, the n-grams of all documents that fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting = WordHashes(), np.zeros(CELLS, np.int64), []
        for batch in batches:
            for text in values(batch.column(0)):
                waiting.append(_cell(ngram_set(text, n, hashes)))
                if len(waiting) == 1000:
                    counts += np.bincount(np.concatenate(waiting), minlength=CELLS)
                    waiting = []
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    sums = docs.select(F.col("text").cast("binary")).mapInArrow(count, "cell bigint, n bigint")
    table = np.zeros(CELLS, np.int64)
    found = sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def random_picks(grams: np.ndarray) -> np.ndarray:
    """The n-gram that comes first in each of a few random orders."""
    turns = np.random.default_rng(0).integers(0, 1 << 63, PICKS, np.uint64) | np.uint64(1)
    return np.array([(grams * turn).min() for turn in turns] if len(grams) else [], np.uint64).view(np.int64)


def prefix_length(size: int, similarity: Fraction) -> int:
    """N-grams of a set of which at least one is in every set similar enough."""
    return size - math.ceil(similarity * size) + 1


def _sets(docs: DataFrame, n: int, similarity: Fraction) -> DataFrame:
    counts = docs.sparkSession.sparkContext.broadcast(_cell_counts(docs, n))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rank = WordHashes(), counts.value
        for batch in batches:
            sizes, signatures, heads, picks = [], [], [], []
            for text in values(batch.column(1)):
                grams = ngram_set(text, n, hashes)
                sizes.append(len(grams))
                signatures.append(xxhash.xxh3_128_digest(grams.tobytes()))
                head = np.argsort(rank[_cell(grams)], kind="stable")[:prefix_length(len(grams), similarity)]
                heads.append(grams[head].view(np.int64) if len(grams) else [])
                picks.append(random_picks(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
                 pa.array(heads, pa.list_(pa.int64())), pa.array(picks, pa.list_(pa.int64()))],
                ["doc_id", "n_ngrams", "signature", "prefix", "picks"],
            )

    schema = _SETS_DDL.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prefixes, schema)


def _leader_pairs(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Each set with the smallest one that has its prefix and size, or most of its picks."""
    num, den = similarity.numerator, similarity.denominator
    picked = sets.select("set", "n_ngrams", F.posexplode("picks").alias("at", "pick"))
    prefixed = sets.select("set", "n_ngrams", F.lit(-1).alias("at"), F.xxhash64("n_ngrams", "prefix").alias("pick"))
    marked = picked.unionByName(prefixed)
    leaders = (
        marked.groupBy("at", "pick")
        .agg(F.min(F.struct("set", "n_ngrams")).alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    size, other = F.col("n_ngrams"), F.col("first.n_ngrams")
    return (
        marked.join(leaders, ["at", "pick"])
        .where((F.col("set") != F.col("first.set")) & (size * den >= other * num) & (other * den >= size * num))
        .groupBy(F.col("first.set").alias("src"), F.col("set").alias("dst"))
        .agg(F.count("*").alias("n"), F.min("at").alias("at"))
        .where((F.col("n") >= PICKS // 2) | (F.col("at") == -1))
        .select("src", "dst", F.lit(1).alias("steps"))
    )


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Each set with its group, named by the smallest leader it is linked with, or itself.

    `followers` counts a group's sets other than its leader. Sets of one component are
    connected already, so no more links between them are needed.
    """
    leaders = saved(links.groupBy(F.col("dst").alias("set")).agg(F.min("src").alias("group")), "ngram-leaders")
    followers = leaders.groupBy("group").agg(F.count("*").alias("followers"))
    return (
        sets.join(leaders, "set", "left").withColumn("group", F.coalesce("group", "set"))
        .join(followers, "group", "left")
        .join(components(links).withColumnRenamed("node", "set"), "set", "left")
        .select("set", "group", F.coalesce("followers", F.lit(0)).alias("followers"),
                F.coalesce("component", "set").alias("component"), "n_ngrams", "prefix")
    )


def _group_pairs(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (src, dst) of groups that may hold similar members, the larger group first.

    Two sets share nothing that comes before their first common n-gram, so they are only
    similar if both have enough n-grams from there on. A passage that many documents quote
    comes late in their prefixes and so brings few of them together. For groups, the members
    with the n-gram that leave the most room count.

    `steps` says how far apart the leaders of such groups can be: one link between two
    members, and one more from each member to its leader.
    """
    num, den = similarity.numerator, similarity.denominator
    grams = (
        members.select("group", "component", "followers", "n_ngrams", F.posexplode("prefix").alias("at", "gram"))
        .groupBy("gram", "group", "component", "followers").agg(
            F.min("n_ngrams").alias("low"), F.max("n_ngrams").alias("high"),
            F.max(F.col("n_ngrams") - F.col("at")).alias("rest"),
        )
    )
    order = lambda side: F.struct(f"{side}.followers", f"{side}.group")
    return (
        grams.alias("a").join(grams.alias("b"), "gram")
        .where(
            (order("a") > order("b")) & (F.col("a.component") != F.col("b.component"))
            & (F.col("a.high") * den >= F.col("b.low") * num)
            & (F.col("b.high") * den >= F.col("a.low") * num)
            & (F.least("a.rest", "b.rest") * (num + den) >= (F.col("a.low") + F.col("b.low")) * num)
        )
        .select(
            F.col("a.group").alias("src"), F.col("b.group").alias("dst"),
            F.expr("1 + int(a.followers > 0) + int(b.followers > 0)").alias("steps"),
        )
        .distinct()
    )


def _enough(common: Column, small: Column, large: Column, similarity: Fraction) -> Column:
    """Whether sets of these sizes can be similar with so many n-grams in both prefixes.

    One of the two sets lacks all other n-grams of its own prefix in the other set.
    """
    num, den = similarity.numerator, similarity.denominator
    # A prefix leaves out ceil(similarity * size) - 1 n-grams.
    beyond = F.ceil(large * num / den) - 1
    return (common + beyond) * (num + den) >= (F.greatest(small, F.ceil(large * num / den)) + large) * num


def _member_pairs(members: DataFrame, docs: DataFrame, n: int, similarity: Fraction) -> DataFrame:
    """Pairs (src, dst) of sets in different groups that may be similar."""
    groups = saved(_group_pairs(members, similarity), "ngram-groups")
    # Two single sets are verified once, as members.
    close = groups.where("steps = 1").select("src", "dst").unionByName(
        _verified(groups.where("steps > 1"), docs, n, similarity)
    ).toDF("left", "right")
    num, den = similarity.numerator, similarity.denominator
    side = lambda group, name: members.select(
        F.col("group").alias(group), F.col("set").alias(name),
        F.col("n_ngrams").alias(f"{name}_size"), F.col("prefix").alias(f"{name}_prefix"),
    )
    small, large = F.least("src_size", "dst_size"), F.greatest("src_size", "dst_size")
    common = F.size(F.array_intersect("src_prefix", "dst_prefix"))
    # The smaller group goes first; members of the larger one are filtered as they are joined.
    return (
        close.join(side("right", "dst"), "right").join(side("left", "src"), "left")
        .where((small * den >= large * num) & _enough(common, small, large, similarity))
        .select("src", "dst", F.lit(1).alias("steps"))
    )


def _verifier(n: int, similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    num, den = similarity.numerator, similarity.denominator

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, grams = WordHashes(), None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            columns = (values(batch.column(c)) for c in ("text", "other", "steps"))
            for text, other, steps in zip(*columns, strict=True):
                if text != last:
                    last, grams = text, ngram_set(text, n, hashes)
                others = ngram_set(other, n, hashes)
                both = len(np.intersect1d(grams, others, assume_unique=True))
                least = den - steps * (den - num)
                keep.append(both * den >= least * (len(grams) + len(others) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return verify


def _verified(pairs: DataFrame, docs: DataFrame, n: int, similarity: Fraction) -> DataFrame:
    """The pairs (src, dst) of sets at most `steps` links apart, judged on their whole texts.

    A link allows a Jaccard distance of 1 - similarity, and distances add up.
    """
    pairs = saved(pairs, "ngram-candidates")
    wanted = pairs.select(F.col("src").alias("set")).union(pairs.select("dst")).distinct()
    texts = docs.select(F.col("doc_id").alias("set"), F.col("text").cast("binary").alias("text"))
    # Most documents are in no pair. A table of at most ID_CELLS numbers keeps nearly all of
    # their texts from being shuffled.
    cell = F.pmod(F.xxhash64("set"), F.lit(ID_CELLS)).alias("cell")
    texts = saved(
        texts.withColumn("cell", cell).join(F.broadcast(wanted.select(cell).distinct()), "cell", "left_semi")
        .drop("cell").join(wanted, "set", "left_semi").dropDuplicates(["set"]),
        "ngram-texts",
    )
    rows = (
        pairs.join(texts.select(F.col("set").alias("src"), "text"), "src")
        .join(texts.select(F.col("set").alias("dst"), F.col("text").alias("other")), "dst")
        .select("src", "dst", "steps", "text", "other")
    )
    kind = pairs.schema["src"].dataType.simpleString()
    return saved(rows.mapInArrow(_verifier(n, similarity), f"src {kind}, dst {kind}"), "ngram-links")


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word n-grams are similar: (doc_id, n_ngrams, component_id).

    `docs` needs doc_id and text. component_id is the smallest doc_id that can be
    reached over links, the document's own included. Words are separated by ASCII
    white space, and A-Z count as a-z. A text with fewer than `n` words has one n-gram.
    NULL, empty and blank texts have none and are linked with nothing. Every row of
    `docs` gives one row; rows that repeat a doc_id are treated like copies.
    """
    similarity = Fraction(similarity).limit_denominator(1000)
    sets = saved(_sets(docs, n, similarity), "ngram-sets")
    # One row for each distinct set, named by the smallest document that has it.
    distinct = saved(
        sets.where("n_ngrams > 0").groupBy("signature")
        .agg(F.min("doc_id").alias("set"),
             *[F.first(c).alias(c) for c in ("n_ngrams", "prefix", "picks")]),
        "ngram-distinct",
    )
    links = _verified(_leader_pairs(distinct, similarity), docs, n, similarity)
    members = saved(_grouped(distinct, links), "ngram-members")
    links = links.unionByName(_verified(_member_pairs(members, docs, n, similarity), docs, n, similarity))
    found = distinct.select("signature", "set").join(
        components(links).withColumnRenamed("node", "set"), "set", "left"
    ).select("signature", F.coalesce("component", "set").alias("component"))
    return sets.select("doc_id", "n_ngrams", "signature").join(found, "signature", "left").select(
        "doc_id", "n_ngrams", F.coalesce("component", "doc_id").alias("component_id")
    )
