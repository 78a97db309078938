"""Group documents whose SimHash fingerprints differ in few bits, exactly.

The 64 bits are dealt into parts, correlated bits into the same one. If two fingerprints
differ in at most `distance` bits and the parts' thresholds add up to
`distance - parts + 1`, then in some part they differ in no more bits than its threshold.
So each fingerprint is looked up, part by part, under all values within that part's
threshold, and what it meets there is verified on all 64 bits. Parts that many
fingerprints agree in get a low threshold or, with -1, are left out; the allocation with
the fewest expected rows and comparisons is found by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import LOWER_ASCII, saved
from feedworks.llm.linking import components

BITS = 64
#: Shingles hashed at once, so that memory does not grow with the length of a text.
HASHED_AT_ONCE = 1 << 18
#: Cost of one comparison, in rows sent to a lookup.
COMPARISON_COST = 0.005
#: Rows of one lookup value that one task compares; larger sets are split into blocks.
BLOCK_ROWS = 100_000
#: In sets of so few rows, all are compared at once with those of other small sets.
SMALL_SET = 32


class Part(NamedTuple):
    """Some of the 64 bits, and in how many of them a lookup may differ (-1: no lookup)."""

    bits: tuple[int, ...]
    threshold: int


def fingerprint(text: bytes, n: int) -> int:
    """SimHash of the word n-grams of a UTF-8 text, repeats included; 0 without words.

    A bit is 1 if it is set in over half the n-grams' XXH64 hashes.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][: max(1, len(words) - n + 1)]
    spans = list(zip(starts, ends[min(n, len(words)) - 1:], strict=True))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), HASHED_AT_ONCE):
        part = spans[at:at + HASHED_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little")


def simhash(text: Column, n: int = 4) -> Column:
    """Fingerprint of a text as a long with the same 64 bits; 0 for NULL."""

    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py() or b"", n) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(prints, "bigint")(text.cast("binary"))


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float64)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["cell", "n"]
        )

    cells = prints.select("print").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        both[cell] = n
    return both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, rows: int, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into parts of nearly equal size, correlated ones together.

    Each part starts with the strongest pair left and takes the bit that goes best with
    those it has.
    """
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        among = related[np.ix_(left, left)]
        group = [left[i] for i in np.unravel_index(among.argmax(), among.shape)] if among.any() else left[:2]
        while len(group) < size:
            rest = [b for b in left if b not in group]
            group.append(rest[int(related[np.ix_(rest, group)].sum(1).argmax())])
        left = [b for b in left if b not in group]
        groups.append(tuple(sorted(group)))
    return groups


def _mask(bits: tuple[int, ...]) -> int:
    """The bits as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def expected_cost(bits: tuple[int, ...], alike: int, both: np.ndarray, rows: int, threshold: int) -> float:
    """Rows and comparisons that a part adds with a threshold, in rows.

    `alike` counts the pairs that agree in all its bits. How many more differ in a few
    follows from how often each bit differs, taken as independent.
    """
    if threshold < 0:
        return 0.0
    share = np.diag(both)[list(bits)] / rows
    differ = 2 * share * (1 - share)
    ways = [1.0] + [0.0] * threshold
    for odds in differ / (1 - differ):
        for t in range(threshold, 0, -1):
            ways[t] += ways[t - 1] * odds
    visits = sum(comb(len(bits), t) for t in range(1, threshold + 1)) / 2
    return rows * (1 + visits) + COMPARISON_COST * alike * sum(ways)


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one for each part and -1 at least, that add up to `total` at the least cost.

    `costs[part][threshold + 1]` is what a part's threshold costs.
    """
    best = {0: (0.0, [])}
    for part in costs:
        found: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, -1):
                option = (cost + more, [*chosen, threshold])
                found[spent + threshold] = min(found.get(spent + threshold, option), option)
        best = found
    return best[total]


def plan_parts(prints: DataFrame, distance: int) -> list[Part]:
    """The cheapest way to find all pairs of distinct fingerprints within `distance` bits.

    Tries 2 to `distance` parts, or one if `distance` is below 2; with more, every threshold
    would be 0. All fingerprints count.
    """
    rows = prints.count()
    if rows < 2:
        return []
    both = _bit_pairs(prints)
    ways = [group_bits(both, rows, parts) for parts in range(2, distance + 1)] or [group_bits(both, rows, 1)]
    parts = [bits for way in ways for bits in way]
    values = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(_mask(bits))).alias("value"))
        for i, bits in enumerate(parts)
    ])).alias("v")
    alike = dict(
        prints.select(values).groupBy("v").count().groupBy("v.part")
        .agg(F.sum(F.col("count").cast("double") * F.col("count"))).collect()
    )
    plans, at = [], 0
    for way in ways:
        costs = [[expected_cost(bits, alike[at + i], both, rows, t) for t in range(-1, distance + 1)]
                 for i, bits in enumerate(way)]
        plans.append((*allocate(costs, distance - len(way) + 1), way))
        at += len(way)
    _, thresholds, way = min(plans)
    return [Part(bits, t) for bits, t in zip(way, thresholds, strict=True)]


def _lookups(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """Each fingerprint under its own value of every part, and as a guest under those near it.

    Of two values, only the smaller one's fingerprints visit the greater.
    """
    near = [
        (i, _mask(p.bits), np.array([_mask(c) for t in range(1, p.threshold + 1) for c in combinations(p.bits, t)], np.int64))
        for i, p in enumerate(parts) if p.threshold >= 0
    ]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for part, mask, flips in near:
                value = own & mask
                rows = [(value, own, False)]
                for flip in flips:
                    other = value ^ flip
                    up = other > value
                    rows.append((other[up], own[up], True))
                for values, guests, guest in rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), part, np.int32)), pa.array(values), pa.array(guests),
                         pa.array(np.full(len(values), guest))],
                        ["part", "value", "print", "guest"],
                    )

    return prints.select("print").mapInArrow(look_up, "part int, value bigint, print bigint, guest boolean")


def _roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """For each place below `size`, the first place that links lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[src], root[dst])
        before = root.copy()
        np.minimum.at(root, src, low)
        np.minimum.at(root, dst, low)
        root = root[root]
        if (before == root).all():
            return root


def _spanning(prints: np.ndarray, hosts: int, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all fingerprints of one set which are connected; the first `hosts` aren't guests.

    Searches outwards from one at a time and compares only with those not reached yet, so
    a set of near copies takes about one comparison for each.
    """
    src, dst = [], []
    free_hosts, free_guests = np.arange(hosts), np.arange(hosts, len(prints))
    while len(free_hosts):
        front, free_hosts = [free_hosts[:1]], free_hosts[1:]
        while front:
            block = front.pop()
            for start in range(0, len(block), 256):
                some = block[start:start + 256]
                for guests in (False, True):
                    free = free_guests if guests else free_hosts
                    # Two guests needn't be compared: another value brings them together.
                    seeds = some[some < hosts] if guests else some
                    if not len(free) or not len(seeds):
                        continue
                    near = np.zeros(len(free), bool)
                    for seed in seeds:
                        hit = ~near & (np.bitwise_count(prints[free] ^ prints[seed]) <= distance)
                        if hit.any():
                            near |= hit
                            dst.append(free[hit])
                            src.append(np.full(hit.sum(), seed))
                    if near.any():
                        front.append(free[near])
                        if guests:
                            free_guests = free[~near]
                        else:
                            free_hosts = free[~near]
    return src, dst


def near_links(keys: np.ndarray, prints: np.ndarray, guest: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys and at most `distance` different bits.

    Rows are sorted by key, guests last. Connected rows get enough links to connect them,
    at most one each, not all links between them.
    """
    size = len(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if size else np.empty(0, int)
    counts = np.diff(np.r_[first, size])
    end = np.repeat(first + counts, counts)
    src, dst = [], []
    small = np.repeat(counts <= SMALL_SET, counts)
    base, step = np.flatnonzero(~guest & small), 1
    while len(base := base[base + step < end[base]]):
        near = np.bitwise_count(prints[base] ^ prints[base + step]) <= distance
        src.append(base[near])
        dst.append(base[near] + step)
        step += 1
    for start, count in zip(first[counts > SMALL_SET], counts[counts > SMALL_SET], strict=True):
        hosts = count - int(guest[start:start + count].sum())
        a, b = _spanning(prints[start:start + count], hosts, distance)
        src += [x + start for x in a]
        dst += [x + start for x in b]
    if not src:
        return prints[:0], prints[:0]
    root = _roots(np.concatenate(src), np.concatenate(dst), size)
    linked = np.flatnonzero(root != np.arange(size))
    return prints[root[linked]], prints[linked]


def _compare(lookups: DataFrame, distance: int, block_rows: int) -> DataFrame:
    """Links (src, dst) between fingerprints that meet under a value.

    A value with over `block_rows` rows is split into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    large = (
        lookups.groupBy("part", "value").count().where(F.col("count") > block_rows)
        .select("part", "value", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    rows = (
        lookups.join(saved(large, "simhash-large"), ["part", "value"], "left")
        .select("part", "value", "print", "guest", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "guest", "print")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(keys: np.ndarray, guest: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            found = near_links(keys, prints.view(np.uint64), guest, distance)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["src", "dst"])

        for batch in batches:
            if not len(batch):
                continue
            columns = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "guest", "print"))
            keys = columns[0]
            # Rows of the last key wait for the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and keys[0] != held[0][0][0]:
                held.append(tuple(c[:cut] for c in columns))
                yield links(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append(tuple(c[cut:] for c in columns))
        if held:
            yield links(*map(np.concatenate, zip(*held, strict=True)))

    return rows.repartition("key").sortWithinPartitions("key", "guest").mapInArrow(compare, "src bigint, dst bigint")


def near_fingerprints(
    docs: DataFrame, n: int = 5, distance: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group documents by SimHash: (doc_id, fingerprint, component_id).

    `docs` needs doc_id and text. Fingerprints are made of the hashes of all runs of `n`
    words, A-Z counting as a-z; a shorter text is one run, and NULL, empty and blank texts
    have fingerprint 0 and are grouped like all others. Fingerprints are linked if they
    differ in at most `distance` bits. component_id is the smallest doc_id that can be
    reached over links, the document's own included. Every row gives one row; an empty
    table gives an empty one. Copies count once in the search.
    """
    marked = saved(docs.select("doc_id", simhash(F.col("text"), n).alias("print")), "simhash-documents")
    prints = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-prints")
    parts = plan_parts(prints, distance)
    if not parts:
        return _named(marked, prints.select("print", F.col("first").alias("component_id")))
    found = components(saved(_compare(_lookups(prints, parts), distance, block_rows), "simhash-links"))
    linked = prints.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return _named(marked, saved(linked.join(smallest, "component").select("print", "component_id"), "simhash-groups"))


def _named(marked: DataFrame, groups: DataFrame) -> DataFrame:
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "print").select("doc_id", hexed, "component_id")
