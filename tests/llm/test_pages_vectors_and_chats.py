"""Page texts, vector search, reply trees and token totals on small rows made up here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from feedworks.llm import reply_trees, token_totals, vector_search, wrappers

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="right-sidebar">
<header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
{main}<aside>More</aside><section id="comments"><p>Reader says</p></section>
<form><label>Mail</label></form><script>var t="</p>";</script><footer>&copy; Site</footer></body></html>"""


def _texts(spark, pages):
    rows = [(i, url, html, "old") for i, (url, html) in enumerate(pages)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    return {r.page_id: r.text for r in found.collect()}


def test_article_text_without_the_rest_of_the_page(spark):
    article = "<article><h1>A &amp;  B</h1><p><b>One\n two<br>three<p>Four<div class='ad'>Buy</div></article>"
    plain = "<div class='x1'><div class='story'><h2>Title</h2><p>First {0} text here</p><p>Second {0} one</p></div></div>"
    pages = [("http://a.example/1", PAGE.format(main=article)), (None, None), ("http://a.example/2", ""),
             ("no url", "plain <i>text</i> &lt;"), ("http://a.example/3", PAGE.format(main=article)[:-120])]
    pages += [(f"http://b.example/{i}", PAGE.format(main=plain.format(f"w{i}"))) for i in range(5)]
    pages += [("http://c.example/deep", "<div>" * 3000 + "deep")]
    found = _texts(spark, pages)
    assert found[0] == found[4] == "A & B\nOne two three\nFour"
    assert (found[1], found[2], found[3], found[10]) == ("", "", "plain text <", "deep")
    assert [found[5 + i] for i in range(5)] == [f"Title\nFirst w{i} text here\nSecond w{i} one" for i in range(5)]


def _text_on_all(spark, page, pages=20):
    """The text of the last of so many pages of one site; {0} in the page differs on each."""
    return _texts(spark, [("http://a.example/", PAGE.format(main=page.format(i))) for i in range(pages)])[pages - 1]


def test_text_that_all_pages_share_stays_in_the_article(spark):
    page = "<article><h1>T{0}</h1><p>By our staff</p><h2>Summary</h2><p>a{0}</p><p>b{0}</p><h2>End {0}</h2></article>"
    assert _text_on_all(spark, page) == "T19\nBy our staff\nSummary\na19\nb19\nEnd 19"


def test_sister_pages_show_where_an_unmarked_article_is(spark):
    """Made-up pages whose names say nothing: only the other pages tell the site's own text from the article."""
    page = ("<div class='one'>The Daily Example, since 1901</div><div><div>Fair today</div><div class='two'><h1>T{0}</h1>"
            "<p>By our staff</p><p>Words {0} of news</p></div></div><div class='three'><p>All rights reserved</p></div>")
    html = lambda i: f"<html><body>{page.format(i)}</body></html>"
    found = _texts(spark, [(f"http://a.example/{i}", html(i)) for i in range(4)] + [("http://b.example/", html(9))])
    assert [found[i] for i in range(4)] == [f"T{i}\nBy our staff\nWords {i} of news" for i in range(4)]
    assert found[4].startswith("The Daily Example") and found[4].endswith("All rights reserved")
    # Copies of one page say nothing about it.
    found = _texts(spark, [("http://c.example/", html(1))] * 3)
    assert found[0] == found[2] and "Words 1 of news" in found[0]


def test_long_texts_that_start_alike_differ(spark):
    from feedworks.llm.html_text import parse
    opening = "word " * 60
    a, b = (wrappers.outline(parse(f"<p>{opening}{end}</p>")) for end in "xy")
    assert wrappers.align(a, b)["parts"][0]["text"] is None
    page = f"<article><h1>T{{0}}</h1><div>{opening}{{0}}</div></article>"
    assert _text_on_all(spark, page) == f"T19\n{opening}19"


@pytest.mark.parametrize("page", [
    "<div class='post'><h1>Title</h1><div class='body'><p>{0}</p><p>{1}</p></div><div class='more'><p>End</p></div></div>",
    "<h1>Title</h1><div class='body'><p>{0}</p><p>{1}</p></div><section><p>End</p></section>",
    "<main><h1>Title</h1><article><p>{0}</p><p>{1}</p></article><p>End</p></main>",
    "<div><div><h1>Title</h1><article><p>{0}</p><p>{1}</p></article><section>End</section></div></div>",
    "<ul><li><a href='/'>Home</a></ul><div><h1>Title</h1><div><p>{0}</p><p>{1}</p></div><p>End</p></div>",
])
def test_headings_and_sections_beside_the_longest_part_stay(spark, page):
    first, second = "first " * 40 + "one", "second " * 40 + "one"
    assert _text_on_all(spark, page.format(first, second), 2) == f"Title\n{first}\n{second}\nEnd"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_that_only_mention_an_aside_are_text(spark, tag):
    page = (
        f"<{tag}><div class='article-header'><h1>Title</h1></div><h2 id='related-work'>Related work</h2><h2 id='search'>Search</h2>"
        "<section id='search-methods'><p>Methods</p></section><table class='share-prices'><tr><td>7</table>"
        "<div class='share-buttons'>Share</div><div class='wide ad'>Buy</div><div role='search'>Find</div>"
        f"<div class='cookie-notice'>Cookies</div></{tag}>"
    )
    assert _text_on_all(spark, page, 1) == "Title\nRelated work\nSearch\nMethods\n7"


def test_wrappers_hold_optional_and_repeated_parts():
    from feedworks.llm.html_text import parse
    a, b = (wrappers.outline(parse(f"<div><h1>{t}</h1>{more}<p>x</p><p>y</p></div>"))
            for t, more in (("One", ""), ("Two", "<table><tr><td>z</table>")))
    div = wrappers.align(a, b)["parts"][0]
    assert [(p["key"], p["maybe"], p["many"]) for p in div["parts"]] == [
        ("h1", False, False), ("table", True, False), ("p", False, True)]
    assert div["parts"][0]["text"] is None


@pytest.mark.parametrize("rows", [0, 1, 7, 700])
def test_nearest_vectors_match_brute_force(spark, rows):
    rng = random.Random(rows)
    data = [(i, [rng.randint(-9, 9) for _ in range(4)] if i % 3 else [1, 2, 3]) for i in range(rows)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<bigint>")
    want = []
    for q, v in data[::5]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in data if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = vector_search.nearest(vectors, vectors.where("vec_id % 5 = 0")).collect()
    assert sorted(map(tuple, got)) == want


def test_unusable_vectors(spark):
    rows = [(None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1.0],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(vector_search.usable(F.col("v")))
    assert [r[0] for r in found.collect()] == [False, False, False, False, True, True]


# The chat turns below are made up for the tests.
MESSAGES = "tree_id long, id long, parent_id long, role string, text string, score double"


def test_best_branch_of_a_tree_reads_back(spark):
    trap = r"<|end|> \ <\|turn x|> <|"
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", trap, 0.9),
            (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "ok", 0.9), (2, 1, None, "a|>b", "x", None),
            (2, 1, None, "a|>b", "x", None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
            (4, 9, 77, "user", "parent is missing", 0.0), (None, 1, None, "user", "no tree", 0.0)]
    done = reply_trees.format_conversations(spark.createDataFrame(rows, MESSAGES))
    read = done.select(
        "tree_id", "leaf_id", "n_turns", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    got = {r.tree_id: (r.leaf_id, r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got == {
        1: (5, 4, [("user", "hi"), ("assistant", trap), ("user", ""), ("assistant", "ok")], trap + "ok"),
        2: (1, 1, [("a|>b", "x")], ""),
        4: (9, 1, [("user", "parent is missing")], ""),
    }


def test_long_thread_and_second_branch(spark):
    chain = [(1, i, i - 1 or None, "assistant", f"{i},", 1.0) for i in range(1, 101)] + [(1, 200, 50, "user", "x", 0.0)]
    done = reply_trees.format_conversations(spark.createDataFrame(chain, MESSAGES), branches=2)
    loss = reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    got = {r[0]: r[1] for r in done.select("leaf_id", loss).collect()}
    assert got == {100: "".join(f"{i}," for i in range(1, 101)), 200: "".join(f"{i}," for i in range(1, 51))}
    assert reply_trees.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_token_totals_follow_changes_once(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary, table = os.path.join(folder, "byte_bpe_50k.tiktoken"), "token_tests.totals"
    kind = "change string, source string, lang string, text string"
    commit = lambda batch, rows: token_totals.commit_batch(
        spark.createDataFrame(rows, kind), batch, table, vocabulary, "v1")
    commit("1", [("insert", "a", "en", "one two"), ("insert", "a", "en", "gone"), ("insert", None, None, None)])
    second = [("delete", "a", "en", "gone"), ("update_before", "a", "en", "one two"), ("update_after", "b", "en", "one two three")]
    commit("2", second)
    commit("2", second)
    commit("3", [])
    with pytest.raises(Exception):
        commit("4", [("upsert", "a", "en", "x")])
    got = sorted(map(tuple, token_totals.totals(spark, table).collect()), key=repr)
    assert got == sorted([("b", "en", "v1", 1, 3), (None, None, "v1", 1, 0)], key=repr)
