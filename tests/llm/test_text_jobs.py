"""Text operators on small rows made up here, odd ones included, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedworks.llm import decontamination, language, mixing, ngram_join, quality, repeated_spans

DOCS = "doc_id long, text string, source string, found string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _prose(seed: int, sentences: int) -> str:
    w = _words(seed, sentences * 9)
    return " ".join(" ".join(w[i:i + 9]).capitalize() + "." for i in range(0, len(w), 9))


def _docs(spark, texts, source="a"):
    rows = [(i, t, source, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# --- mixing

def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), rng.choice(["a", "b", "c", None]), "") for i in range(600)]
    rows += [(600, None, "a", ""), (601, "", "b", ""), (602, "x " * 20000, "a", "")]
    runs = []
    for parts in (2, 7):
        queue = mixing.fair_queue(spark.createDataFrame(rows, DOCS).repartition(parts))
        runs.append(sorted(map(tuple, queue.where("served").select("doc_id", "epoch").collect())))
        sums = queue.groupBy("source").agg(
            F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("size").alias("longest"),
            F.sum(F.when(F.col("served"), F.col("size")).otherwise(0)).alias("taken"),
        ).collect()
        assert sum(r.target for r in sums) == pytest.approx(sum(r.size for r in sums))
        for r in sums:
            assert r.target <= 3 * r.size + 1e-6
            assert abs(r.taken - r.target) <= r.longest / 2 + 1
    assert runs[0] == runs[1]


def test_full_sources_leave_their_share_to_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0)).collect()}
    assert targets["a"] == 30 and targets["b"] == pytest.approx(1980 * 2 / 3)
    assert targets[None] == pytest.approx(1980 / 3)


def test_mix_equals_a_plain_queue(spark):
    """A queue that serves one document at a time, by the clock of fair service."""
    draw = random.Random(11)
    rows = [(i, " ".join("w" * draw.choice([0, 1, 3, 40, 200])), draw.choice("aaaaabbc"), "x") for i in range(400)]
    queue = mixing.fair_queue(spark.createDataFrame(rows, DOCS)).orderBy("finish", "doc_id", "epoch").collect()
    sizes = {i: len(text.split()) for i, text, *_ in rows}
    order = {r.doc_id: n for n, r in enumerate(queue) if r.epoch == 1}
    waiting = {s: sorted((i for i, _, source, _ in rows if source == s), key=order.get) * 3 for s in "abc"}
    targets = {r.source: r.target for r in queue}
    given, served = dict.fromkeys("abc", 0), []
    while any(waiting.values()):
        clock, source = min(((given[s] + sizes[docs[0]] / 2) / targets[s], s) for s, docs in waiting.items() if docs)
        if clock > 1:
            break
        doc = waiting[source].pop(0)
        given[source] += sizes[doc]
        if sizes[doc]:
            served.append(doc)
    assert sorted(r.doc_id for r in queue if r.served) == sorted(served)


def test_mix_of_nothing(spark):
    assert mixing.fair_queue(_docs(spark, ["x"]).limit(0)).count() == 0
    assert mixing.fair_queue(_docs(spark, [None, ""])).where("served").count() == 0


# --- near copies

def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    base = _words(5, 60)
    texts = [None, "", " \n", "two words", "Two  words", " ".join(base), " ".join(base).upper()]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz") * 3
        texts.append(" ".join(copy[rng.randint(0, 4):]))
    texts += [" ".join(_words(s, 30)) for s in range(20)]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()

    sets = [grams(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 10 * len(a & b) >= 7 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = ngram_join.similar_documents(_docs(spark, texts), n=3, similarity=0.7).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_of_different_groups_become_pairs(spark, similarity):
    rng = random.Random(4)
    common = _words(8, 20)
    texts = [" ".join(common[rng.randint(0, 9):] + _words(s % 25, rng.randint(0, 9))) for s in range(150)]
    sets = [set(t.split()) for t in texts]
    similar = {
        (i, j) for j in range(150) for i in range(j + 1)
        if len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) and sets[i]
    }
    docs = _docs(spark, texts)
    prefixes = ngram_join._sets(docs, 1, similarity)
    leaders = [min((i for i, k in similar if k == j), default=j) for j in range(150)]
    for group in (leaders, list(range(150))):
        followers = Counter(g for j, g in enumerate(group) if j != g)
        named = [(j, g, g, followers[g]) for j, g in enumerate(group)]
        members = prefixes.join(
            spark.createDataFrame(named, "doc_id long, group long, component long, followers long"), "doc_id"
        ).withColumnRenamed("doc_id", "set")
        want = {(i, j) for i, j in similar if group[i] != group[j]}
        found = ngram_join._member_pairs(members, docs, 1, similarity).collect()
        assert want and want <= {(min(p.src, p.dst), max(p.src, p.dst)) for p in found}


def test_repeated_rows_and_no_rows(spark):
    docs = _docs(spark, ["a b c d e f"] * 2)
    assert ngram_join.similar_documents(docs.union(docs)).count() == 4
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


# --- repeated passages

def test_later_copies_of_a_passage_go(spark):
    passage = _prose(100, 7)
    texts = [
        f"{_prose(1, 3)} {passage} {_prose(2, 3)}", f"Begun {passage} then on", _prose(3, 5), None, "",
        f"{_prose(4, 2)}\n{passage}", _prose(3, 5), "Short. Line.", "Short. Line.",
    ]
    rows = {r.doc_id: r for r in repeated_spans.drop_repeated_spans(_docs(spark, texts)).collect()}
    for i in (0, 2, 3, 4, 7, 8):
        assert (rows[i].text, rows[i].n_removed) == (texts[i], 0)
    assert rows[5].text == _prose(4, 2)
    assert rows[6].text == "" and rows[6].found == "kept"
    # The first and last sentence run into the text around them; all between them go.
    assert len(rows[1].text.split()) <= 3 + 2 * 9


def test_passages_without_punctuation_are_found(spark):
    passage = " ".join(_words(9, 300))
    texts = [f"{' '.join(_words(s, 40))} {passage} {' '.join(_words(s + 50, 40))}" for s in (1, 2)]
    first, second = repeated_spans.drop_repeated_spans(_docs(spark, texts)).orderBy("doc_id").collect()
    assert first.text == texts[0] and len(second.text.split()) < 80 + 150


def test_passages_inside_longer_sentences_are_found(spark):
    texts = []
    for seed in range(60):
        passage = " ".join(_words(seed, 51))
        texts += [f"{' '.join(_words(1000 + 2 * seed + i, 9))} {passage} {' '.join(_words(2000 + 2 * seed + i, 9))}." for i in (0, 1)]
    w = _words(7, 51)
    middle = f"{' '.join(w[:15])}. {' '.join(w[15:35])}. {' '.join(w[35:])}"
    texts += [f"One more {middle} and on.", f"Another {middle} then off."]
    rows = repeated_spans.drop_repeated_spans(_docs(spark, texts)).orderBy("doc_id").collect()
    for first, second, text in zip(rows[::2], rows[1::2], texts[::2], strict=True):
        assert (first.text, first.n_removed) == (text, 0)
        assert second.n_removed and len(second.text.split()) <= 18 + 51 - 12


def test_short_repeated_runs_go_and_their_first_place_stays(spark):
    short = "Seven words are in this first sentence. Seven more words are in the second."
    texts = [f"{_prose(1, 2)} {short} {_prose(2, 2)}", f"{_prose(3, 2)} {short} {_prose(4, 2)}", "la " * 40]
    rows = repeated_spans.drop_repeated_spans(_docs(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    assert (rows[1].text, rows[1].n_removed) == (f"{_prose(3, 2)} {_prose(4, 2)}", 2)
    assert rows[2].text == " ".join(["la"] * 12)


# --- benchmark passages

def test_passages_match_brute_force(spark):
    rng = random.Random(7)
    items = [(1, " ".join(_words(1, 25))), (2, "just two"), (3, None), (4, "!?"), (None, " ".join(_words(2, 10))),
             (1, " ".join(_words(3, 12))), (5, "aaa " * 12)]
    texts = [None, "", "Just, TWO!", "aaa " * 30, "été just two"]
    for s in range(30):
        w, source = _words(s + 10, 30), (items[rng.choice([0, 5, 4])][1]).split()
        at = rng.randrange(len(source))
        texts.append(", ".join(w[:15] + source[at:at + rng.randint(5, 25)] + w[15:]))

    def words(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    want = {}
    for i, text in enumerate(texts):
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            patterns = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if p else set()
            for k in range(len(w) - n + 1 if p else 0):
                if tuple(w[k:k + n]) in patterns:
                    hit.update(range(k, k + n))
                    ids.add("" if item is None else str(item))
        want[i] = (len(w), len(hit), sorted(ids))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_chars in (10**6, 60):
        found = decontamination.find_passages(_docs(spark, texts), benchmark, part_chars=part_chars)
        got = {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in found.collect()}
        assert got == want
    clean = decontamination.find_passages(_docs(spark, texts), benchmark.limit(0)).where("found.n_hit > 0")
    assert clean.count() == 0


# --- language and quality

def test_languages_of_held_out_texts(spark):
    # Two made-up languages with different letters.
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, make("aeioutn") if i % 2 else make("zkwyäöü"), "x" if i % 2 else "y") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit(docs.where("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, "x"), (101, "12 !?", "x"), (102, "", None)], docs.schema)
    found = {r.doc_id: (r.lang, r.language) for r in language.with_language(docs.union(odd), profiles).collect()}
    assert all(found[i][1].lang == found[i][0] and 0 < found[i][1].score <= 1 for i in range(40, 80))
    assert {found[i][1].lang for i in (100, 101, 102)} == {"und"}
    nothing = language.fit(docs.limit(0))
    assert {r.language.lang for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    good = [_prose(s, 8) for s in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in _words(s, 60)) for s in range(60, 120)]
    docs = _docs(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = quality.fit(labels.where("doc_id % 3 > 0"), docs)
    odd = spark.createDataFrame([(200, None, "a", ""), (201, "", "a", ""), (202, "x", "a", "")], DOCS)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs.union(odd), model).collect()}
    assert all((scores[i] >= 0.7) == (i < 60) for i in range(0, 120, 3))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 123
    untaught = quality.fit(labels.limit(0), docs)
    assert {r.score for r in quality.with_quality(docs, untaught).collect()} == {1.0}
