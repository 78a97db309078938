"""Remove passages that repeat across documents, found as runs of consecutive sentence parts.

Sentences are cut into parts of a few words at places that the words themselves select, so a
passage is cut alike wherever it stands, also in the middle of longer sentences. Every run of
a few consecutive parts gets a hash. Of all places where a run occurs, the first (smallest
doc_id, NULL last, then position) stays; in all others its parts go. Runs overlap, so a long passage is
found whatever surrounds it.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\s*\n\s*")
_WORD = re.compile(r"\S+\s*")
#: So many consecutive words hold at least one end of a part, and one start of a run. Copies of a
#: passage share all but those near its own ends; so 51 words always hold a whole run of 12.
PART_WINDOW, RUN_WINDOW = 8, 12
#: Documents whose runs are compared with each other before they are shuffled.
DOCS_AT_ONCE = 1000


def _lowest(marks: list[int], window: int) -> set[int]:
    """Places of the lowest number in each stretch of `window` numbers."""
    found, low = set(), -1
    for last in range(window - 1, len(marks)):
        first = last - window + 1
        if low < first:
            low = marks.index(min(marks[first:last + 1]), first)
        elif marks[last] < marks[low]:
            low = last
        found.add(low)
    return found


def sentence_parts(text: str) -> tuple[list[int], set[int]]:
    """End offsets of a text's sentence parts, white space after them included, and where runs start.

    A part ends with its sentence, and after the word with the lowest hash of any PART_WINDOW
    consecutive words of which none ends a sentence. Runs start with a sentence, and after the
    lowest of any RUN_WINDOW such words.
    """
    ends, heads, start = [], set(), 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        if end == start:
            continue
        heads.add(start)
        words = text[start:end].lower().split()
        if len(words) > PART_WINDOW:
            marks = [zlib.crc32(w.encode("utf-8", "replace")) for w in words[:-1]]
            cuts, far = _lowest(marks, PART_WINDOW), _lowest(marks, RUN_WINDOW)
            for i, word in enumerate(_WORD.finditer(text, start, end)):
                if i in cuts:
                    ends.append(word.end())
                    if i in far:
                        heads.add(word.end())
        ends.append(end)
        start = end
    return ends, heads


def runs(text: str, parts: int, words: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Ends of the sentence parts, and each run as (first part, part after the last, hash).

    A run is the shortest one from its first part that has at least so many parts and
    words; the last run is the shortest one up to the end of the text. White space and case
    don't matter.
    """
    ends, heads = sentence_parts(text)
    starts = [0, *ends]
    split = [text[a:b].lower().split() for a, b in zip(starts, ends)]
    spans, tail, last, held = [], None, 0, 0
    for first in range(len(split)):
        while last < len(split) and (last - first < parts or held < words):
            held += len(split[last])
            last += 1
        if last - first < parts or held < words:
            break
        if starts[first] in heads:
            spans.append((first, last))
        tail = first, len(split)
        held -= len(split[first])
    if tail and spans[-1:] != [tail]:
        spans.append(tail)
    joined = [" ".join(p) for p in split]
    return ends, [(a, b, xxhash.xxh3_64_intdigest(" ".join(joined[a:b]).encode())) for a, b in spans]


def _repeats_in(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Mark the runs that an equal one of the same batch comes before: they repeat in any case.

    Their hash gives way to one of their own. So a passage that most documents have sends one row
    from each batch to the task for its hash, not one from each document.
    """
    order = pc.sort_indices(runs, sort_keys=[("hash", "ascending"), ("doc_id", "ascending"), ("place", "ascending")])
    runs = runs.take(order)
    hashes = runs["hash"].to_numpy(zero_copy_only=False)
    repeat = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
    place = runs["place"].to_numpy(zero_copy_only=False)
    own = (hashes.view(np.uint64) ^ (place.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(repeat, own, hashes)), runs["doc_id"], runs["place"], pa.array(repeat)],
        ["hash", "doc_id", "place", "repeat"],
    )


def _run_hashes(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """One row for each run: hash, doc_id, place (CRC of the text, then number of the run), repeat."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, len(b), DOCS_AT_ONCE)):
            rows, places, marks = [], [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                found = runs(text, sentences, words)[1]
                mark = zlib.crc32(text.encode()) << 31
                rows.append(np.full(len(found), i))
                places.append(np.arange(len(found)) + mark)
                marks.append(np.array([value for _, _, value in found], np.uint64))
            rows, places, marks = map(np.concatenate, (rows, places, marks))
            yield _repeats_in(pa.RecordBatch.from_arrays(
                [pa.array(marks.view(np.int64)), batch["doc_id"].take(pa.array(rows)), pa.array(places)],
                ["hash", "doc_id", "place"],
            ))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("text is not null").select("doc_id", "text").mapInArrow(
        hashes, f"hash bigint, doc_id {kind}, place bigint, repeat boolean"
    )


def drop_repeated_spans(docs: DataFrame, sentences: int = 2, words: int = 12) -> DataFrame:
    """Cut repeated passages out of `text`; adds n_removed, the number of sentences cut into.

    A run has at least `sentences` sentences, or parts of them, and `words` words. All that
    repeated runs cover goes. With the defaults, no passage of over 50 words that an earlier
    place has stays whole; some words at either end of it can stay.

    `docs` needs doc_id and text. Keeps all rows and all other columns; existing columns
    named text and n_removed are replaced. A document that repeats earlier ones
    throughout is left with an empty text. A text without repeats is left as it is, and
    so are NULL and empty texts and those shorter than a passage. Rows equal in doc_id and
    text are one document and get the same text.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    first = F.min(F.when(~F.col("repeat"), place)).over(Window.partitionBy("hash"))
    cuts = (
        _run_hashes(docs, sentences, words).withColumn("first", first)
        .where(F.col("repeat") | (place != F.col("first")))
        .groupBy("doc_id", F.shiftright("place", 31).alias("mark"))
        .agg(F.collect_list(F.col("place").bitwiseAND((1 << 31) - 1).cast("int")).alias("cuts"))
        .withColumnRenamed("doc_id", "cut_doc")
    )
    kind = pa.struct([("text", pa.string()), ("n", pa.int64())])

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            # Built in parts, so that the texts of a whole batch are never Python strings at once.
            parts = [pa.array([], kind)]
            for at in range(0, len(texts), 200):
                some = zip(texts.slice(at, 200).to_pylist(), found.slice(at, 200).to_pylist(), strict=True)
                parts.append(pa.array([_without(text, repeats, sentences, words) for text, repeats in some], kind))
            yield pa.concat_arrays(parts)

    columns = [c for c in docs.columns if c != "n_removed"]
    # Not deterministic for Spark, or it would cut all texts once more for a filter on the result.
    cut_text = F.arrow_udf(cut, "struct<text:string,n:bigint>").asNondeterministic()
    kept = cut_text(F.col("d.text"), F.col("c.cuts"))
    return (
        docs.alias("d")
        .join(cuts.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.cut_doc"))
              & (F.crc32(F.col("d.text").cast("binary")) == F.col("c.mark")), "left")
        .select(*[F.col(f"d.`{c}`") for c in columns if c != "text"], kept.alias("kept"))
        .select(*[F.col("kept.text") if c == "text" else F.col(f"`{c}`") for c in columns],
                F.col("kept.n").alias("n_removed"))
    )


def _without(text: str | None, repeats: list[int] | None, sentences: int, words: int) -> dict:
    """The text without the runs with the numbers `repeats`."""
    if not repeats:
        return {"text": text, "n": 0}
    ends, found = runs(text, sentences, words)
    starts, wanted = [0, *ends], frozenset(repeats)
    # Where a text repeats itself word for word, a run can overlap the first one, which stays.
    stays = {value: last for run, (_, last, value) in enumerate(found) if run not in wanted}
    gone: set[int] = set()
    for run, (first, last, value) in enumerate(found):
        if run in wanted:
            gone.update(range(max(first, stays.get(value, 0)), last))
    if not gone:
        return {"text": text, "n": 0}
    left = "".join(text[starts[i]:end] for i, end in enumerate(ends) if i not in gone)
    sentence_ends = [m.end() for m in _END.finditer(text)]
    return {"text": left.rstrip(), "n": len({bisect_right(sentence_ends, starts[i]) for i in gone})}
