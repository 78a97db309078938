"""Find benchmark passages in documents with a multi-pattern search over words.

Every run of `window` consecutive words of a benchmark item is a pattern (a shorter
item is one pattern). The search follows Wu and Manber: a table says how far the
search may jump when it sees a pair of words, so most words of a clean document are
never looked at; where no jump is possible, the pair selects the patterns that end in
it, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import values

#: ASCII letters and digits and all other scripts make words; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.list_(pa.int64()))),
])
_FOUND_DDL = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<array<bigint>>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class PatternTable:
    """Patterns of one length: jumps by word pair, and the patterns that end in each pair."""

    def __init__(self, length: int, patterns: dict[tuple, set[str]]):
        self.length = length
        self.block = min(2, length)
        self.jump: dict[tuple, int] = {}
        self.ending: dict[tuple, list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = pattern[end - self.block:end]
                self.jump[pair] = min(self.jump.get(pair, length), length - end)
            self.ending[pattern[-self.block:]].append((list(pattern), items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and item ids of every occurrence."""
        length, block, jump = self.length, self.block, self.jump
        furthest, end, n = length - block + 1, length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            step = jump.get(pair, furthest)
            if step == 0:
                start = end - length
                for pattern, items in self.ending[pair]:
                    if words[start:end] == pattern:
                        yield start, items
                step = 1
            end += step


def pattern_tables(items: list[tuple[str, bytes]], window: int) -> list[PatternTable]:
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[start:start + length])].add(item_id)
    return [PatternTable(length, patterns) for length, patterns in by_length.items()]


def search_text(text: bytes | None, tables: list[PatternTable], earlier: dict | None) -> dict:
    """What all tables find in one text, added to what an earlier search found."""
    words, items, spans = words_of(text), set(), []
    if earlier:
        items.update(earlier["items"])
        spans.extend(earlier["spans"])
    for table in tables:
        for start, ids in table.search(words):
            items |= ids
            spans.append([start, start + table.length])
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return {
        "n_words": len(words), "n_hit": sum(end - start for start, end in merged),
        "items": sorted(items), "spans": merged,
    }


def _searcher(items: Broadcast, window: int) -> Callable[[Column, Column], Column]:
    """A column function that searches texts for the patterns of the broadcast items."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = pattern_tables(items.value, window)
        for texts, earlier in batches:
            found = [
                search_text(text, tables, before)
                for text, before in zip(values(texts), values(earlier), strict=True)
            ]
            yield pa.array(found, FOUND)

    return F.arrow_udf(search, _FOUND_DDL)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = 20_000_000
) -> DataFrame:
    """Add `found` to every document: n_words, n_hit, items and spans (word positions).

    `docs` needs text, `benchmark` item_id and text. All rows and columns of `docs` are
    kept; a column named found is replaced. NULL and empty texts have no words and no
    hits. Items without words match nothing; a NULL item_id is reported as an empty
    string; items that share an id count once. Benchmark texts are sent to all
    executors in parts of at most about `part_chars` characters (a larger item is a part
    of its own), one pass over the documents each, so the benchmark may have any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.col("text").cast("binary").alias("text"),
    ).where(F.length("text") > 0).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // part_chars + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    found = F.lit(None).cast(_FOUND_DDL)
    for part in range(parts):
        own = [(r["item_id"], bytes(r["text"])) for r in items.where(F.col("part") == part).collect()]
        search = _searcher(spark.sparkContext.broadcast(own), window)
        docs = docs.withColumn("found", search(F.col("text").cast("binary"), found))
        found = F.col("found")
    return docs
