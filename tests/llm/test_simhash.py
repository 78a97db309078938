"""SimHash groups against comparisons of all pairs."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
import xxhash

from feedworks.llm import jobs, simhash


def fingerprint(text: str | None, n: int) -> int:
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").encode().translate(
        bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))).decode().split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(docs: list[tuple[int, int]], distance: int) -> dict[int, int]:
    """Smallest reachable id of every (id, fingerprint), by comparing all pairs."""
    best = {doc: doc for doc, _ in docs}
    while True:
        before = dict(best)
        for a, x in docs:
            for b, y in docs:
                if (x ^ y).bit_count() <= distance:
                    best[a] = min(best[a], best[b])
        if best == before:
            return best


def test_groups_of_documents(spark, odd_dir):
    docs = duckdb.execute(f"SELECT doc_id, text FROM '{odd_dir}/documents.parquet'").fetchall()
    prints = [(doc, fingerprint(text, 4)) for doc, text in docs]
    want = components(prints, 4)
    rows = jobs.near_fingerprints(spark, odd_dir).collect()
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows)
    assert got == sorted((doc, f"{value:016x}", want[doc]) for doc, value in prints)
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize(("distance", "block_rows"), [(0, 1000), (1, 1000), (3, 1000), (4, 1000), (4, 50), (6, 1000)])
def test_all_links_count(spark, distance, block_rows):
    """Made-up fingerprints: chains, a crowd around one value, and values with half the bits in common."""
    draw = random.Random(distance)
    flip = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    centre, half = draw.getrandbits(64), draw.getrandbits(32)
    prints = {draw.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    prints |= {flip(centre, draw.randrange(5)) for _ in range(150)}
    prints |= {draw.getrandbits(32) << 32 | half for _ in range(150)}
    for start in list(prints)[:40]:
        for _ in range(4):
            start = flip(start, draw.randrange(1, distance + 3))
            prints.add(start)
    rows = list(enumerate(prints))
    table = spark.createDataFrame(
        [(int(np.uint64(p).astype(np.int64)),) for p in prints], "print bigint"
    ).repartition(3)
    parts = simhash.plan_parts(table, distance)
    assert sum(p.threshold for p in parts) == distance - len(parts) + 1
    assert sorted(b for p in parts for b in p.bits) == list(range(64))
    found = simhash._compare(simhash._lookups(table, parts), distance, block_rows).collect()
    number = {p: i for i, p in rows}
    unsigned = lambda x: x % (1 << 64)
    links = [(number[unsigned(a)], number[unsigned(b)]) for a, b in found]
    best = dict.fromkeys(number.values(), 0) | {i: i for i in number.values()}
    for _ in best:
        before = dict(best)
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
        if before == best:
            break
    assert best == components(rows, distance)


def test_thresholds_avoid_a_part_that_many_agree_in():
    crowded, free = [0.0, 900.0, 2000.0, 9000.0], [0.0, 10.0, 40.0, 900.0]
    assert simhash.allocate([crowded, free, free], 0) == (50.0, [-1, 0, 1])


def test_odd_tables(spark):
    kind = "doc_id int, text string, print string, first string"
    assert simhash.near_fingerprints(spark.createDataFrame([], kind)).collect() == []
    rows = [(4, "Ab\tcd", "x", "y"), (3, "aB  cd ", "x", "y"), (9, None, None, None), (8, " \n", None, None), (9, None, None, None)]
    got = simhash.near_fingerprints(spark.createDataFrame(rows, kind)).collect()
    alone = f"{fingerprint('ab cd', 5):016x}"
    assert sorted(map(tuple, got)) == [(3, alone, 3), (4, alone, 3), (8, "0" * 16, 8), (9, "0" * 16, 8), (9, "0" * 16, 8)]
    one = simhash.near_fingerprints(spark.createDataFrame(rows[:1], kind)).collect()
    assert [tuple(r) for r in one] == [(4, alone, 4)]


def test_long_text_in_slices(monkeypatch):
    text = " ".join(str(i % 77) for i in range(5000))
    whole = simhash.fingerprint(text.encode(), 4)
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", 100)
    assert simhash.fingerprint(text.encode(), 4) == whole == fingerprint(text, 4)
