"""Extract the main text of web pages with a wrapper inferred for each host.

A wrapper is a regular expression without alternatives over a page's elements: a
sequence of elements, each of which may be optional or repeated and holds a sequence
of its own, with slots where the text differs from page to page. It starts as the
outline of one page and is aligned with page after page of the same host: what only one
side has becomes optional, neighbours of the same kind become one repeated element, and
texts that differ become a slot. The part of the wrapper that holds the article tells
where to read the text of each page. An article or main element is read as a whole, but for what
its markup names an aside, whether or not other pages share its text. On sites without one, the slots
and repeated elements show where the article is: what is the same on all pages before the first
and after the last of them is the site's frame.

Pages are aligned within each task first, then the tasks' wrappers with each other, so a
host may have any number of pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import saved
from feedworks.llm.html_text import Element, blocks, parse

#: Share of a page's text that a part must hold for link lists beside it to be menus.
_MAIN_SHARE = 0.7
_SLOT = None
_LETTER = re.compile(r"[^\W_]")
#: What may stand beside an article element and still belong to it.
_ARTICLE_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 hgroup p section article".split())
#: Asides by whose side a page's menus stand.
_FRAME = frozenset("nav navbar navigation menu header masthead banner footer contentinfo sidebar".split())
_INLINE = frozenset("#page b i em strong a span u s small sub sup code mark font br img wbr abbr cite q".split())


def outline(element: Element) -> dict:
    """The wrapper of a single element: key, pages, chars of text, fixed text or slot, parts.

    `text` is a hash of the element's whole own text, `all` one of the text of its parts too; `plain` tells whether there are words
    outside links, and `frame` whether a menu, header or footer of the page stands in the element.
    """
    parts, own, plain, frame = [], [], False, False
    for item in element.items:
        if isinstance(item, str):
            own.append(item)
            plain = plain or _has_words(item)
        elif item.aside:
            frame = frame or not _FRAME.isdisjoint(item.key.split("."))
        elif item.name in _INLINE:
            own.extend(blocks(item))
            plain = plain or _has_words(item)
        else:
            parts.append(outline(item))
    text = " ".join(" ".join(own).split())
    digest = lambda text: xxhash.xxh3_128_hexdigest(text.encode("utf-8", "replace")) if text else ""
    return {
        "key": element.key, "pages": 1, "chars": len(text) + sum(p["chars"] for p in parts),
        "plain": plain or any(p["plain"] for p in parts), "frame": frame,
        "text": digest(text), "all": digest(text + "".join(p["all"] for p in parts)),
        "parts": _repeats(parts), "many": False, "maybe": False,
    }


def _has_words(item: str | Element) -> bool:
    """Whether a text or an element has words outside links."""
    if isinstance(item, str):
        return bool(_LETTER.search(html.unescape(item)))
    return not item.aside and item.name != "a" and any(map(_has_words, item.items))


def _repeats(parts: list[dict]) -> list[dict]:
    """Join neighbours of the same kind into one repeated element."""
    joined: list[dict] = []
    for part in parts:
        if joined and joined[-1]["key"] == part["key"]:
            pages = max(joined[-1]["pages"], part["pages"])
            joined[-1] = align(joined[-1], part) | {"pages": pages, "many": True}
        else:
            joined.append(part)
    return joined


def align(a: dict, b: dict) -> dict:
    """The wrapper that matches what either of two wrappers of the same kind matches."""
    parts: list[dict] = []
    left, right = a["parts"], b["parts"]
    at = 0
    for part in left:
        match = next((i for i in range(at, len(right)) if right[i]["key"] == part["key"]), None)
        if match is None:
            parts.append(part | {"maybe": True})
            continue
        parts.extend(p | {"maybe": True} for p in right[at:match])
        parts.append(align(part, right[match]))
        at = match + 1
    parts.extend(p | {"maybe": True} for p in right[at:])
    return {
        "key": a["key"], "pages": a["pages"] + b["pages"], "chars": a["chars"] + b["chars"],
        "plain": a["plain"] or b["plain"], "frame": a["frame"] or b["frame"],
        "text": a["text"] if a["text"] == b["text"] else _SLOT,
        "all": a["all"] if a["all"] == b["all"] else _SLOT, "parts": _repeats(parts),
        "many": a["many"] or b["many"], "maybe": a["maybe"] or b["maybe"],
    }


class Rule(NamedTuple):
    """Where a site's pages hold the article: a path of keys, menus below it, and (path, `all`) of its frame."""

    path: list[str]
    menus: list[list[str]]
    frame: list[tuple[list[str], str]]


def main_part(wrapper: dict) -> Rule:
    """The part that holds the article.

    The main element is taken if there is one, otherwise the article element with the
    headings, paragraphs and sections beside it, otherwise the page without the site's frame.
    """
    marked = _marked([wrapper])
    nodes = marked or [wrapper]
    while len(nodes) > 1 and nodes[-1]["key"] != "main" and _adds_article_blocks(*nodes[-2:]):
        nodes.pop()
    return Rule([n["key"] for n in nodes[1:]], list(_menus(nodes[-1])), [] if marked else list(_frame(wrapper)))


def _frame(node: dict) -> Iterator[tuple[list[str], str]]:
    """Parts with the same text on several pages before and after all that differs.

    Headings and paragraphs right beside what differs belong to the article.
    """
    path: list[str] = []
    while True:
        parts = node["parts"]
        article = [i for i, p in enumerate(parts) if p["all"] is _SLOT or p["pages"] < 2]
        if not article or all(parts[i]["all"] is not _SLOT for i in article):
            return
        around = (*parts[:article[0]], *parts[article[-1] + 1:])
        yield from (([*path, p["key"]], p["all"]) for p in around if p["key"].split(".")[0] not in _ARTICLE_BLOCKS)
        node = parts[article[0]]
        if len(article) > 1 or node["many"]:
            return
        path = [*path, node["key"]]


def _marked(nodes: list[dict]) -> list[dict] | None:
    """The way down to the outermost main or article element with the most text."""
    found = None
    for part in nodes[-1]["parts"]:
        here = [*nodes, part]
        inner = here if part["key"] in ("main", "article") else _marked(here)
        if inner and inner[-1]["chars"] and (found is None or inner[-1]["chars"] > found[-1]["chars"]):
            found = inner
    return found


def _adds_article_blocks(outer: dict, inner: dict) -> bool:
    return not outer["frame"] and outer["text"] == "" and all(
        p is inner or p["key"].split(".")[0] in _ARTICLE_BLOCKS for p in outer["parts"]
    )


def _menus(node: dict) -> Iterator[list[str]]:
    """Parts with all their text in links that stand beside the article, not in it."""
    path: list[str] = []
    while node["parts"]:
        inner = max(node["parts"], key=lambda p: (p["key"] == "article", p["chars"]))
        article = inner["key"] == "article"
        dense = inner["parts"] and not inner["many"] and inner["chars"] >= _MAIN_SHARE * node["chars"]
        if not inner["plain"] or not (article or dense):
            break
        if article or node["frame"]:
            kept = {p["key"] for p in node["parts"] if p["plain"]}
            yield from ([*path, key] for key in sorted({p["key"] for p in node["parts"]} - kept))
        if article:
            break
        path, node = [*path, inner["key"]], inner


def _at(element: Element, path: list[str]) -> list[Element]:
    found = [element]
    for key in path:
        found = [i for e in found for i in e.items if isinstance(i, Element) and i.key == key and not i.aside]
    return found


def main_text(page: str | None, rule: Rule | None) -> str:
    """The article's blocks, one to a line. A page that the rule doesn't fit gets its own."""
    if not page:
        return ""
    tree = parse(page)
    if rule is None or not (parts := _at(tree, rule.path)):
        rule = main_part(outline(tree))
        parts = _at(tree, rule.path)
    skipped = {id(e) for part in parts for path in rule.menus for e in _at(part, path)}
    skipped |= {id(e) for path, text in rule.frame for e in _at(tree, path) if outline(e)["all"] == text}
    return "\n".join(text for part in parts for text in blocks(part, frozenset(skipped)))


def _merge(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.RecordBatch]:
    """Align the wrappers of each group in a stream of (group, wrapper)."""
    merged: dict[str, dict] = {}

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(merged), pa.string()), pa.array([json.dumps(w) for w in merged.values()], pa.string())],
            ["host", "wrapper"],
        )

    for batch in batches:
        for host, wrapper in zip(batch["host"].to_pylist(), batch[group].to_pylist(), strict=True):
            new = outline(parse(wrapper or "")) if group == "html" else json.loads(wrapper)
            merged[host] = align(merged[host], new) if host in merged else new
        if len(merged) > 5000:
            yield out()
            merged.clear()
    yield out()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for every host: (host, wrapper as JSON), from all rows of `pages` (host, html)."""
    schema = "host string, wrapper string"
    found = pages.select("host", "html").mapInArrow(lambda b: _merge(b, "html"), schema)
    # A host's wrappers from many tasks meet in a few groups first, then in one.
    for groups in (32, 1):
        found = (
            found.groupBy("host", (F.crc32(F.col("wrapper").cast("binary")) % groups).alias("part"))
            .applyInArrow(_merge_table, schema)
        )
    return found


def _merge_table(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_merge(iter(table.to_batches()), "wrapper"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of every page, to `pages` (url and html are read).

    Keeps all rows and columns; existing columns named text, host and wrapper are
    replaced or dropped. The text leaves out menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments; character references are
    decoded and white space inside a block is one space. NULL or empty pages have an empty
    text. Pages without a host are treated as one site of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.drop("text", "wrapper").withColumn("host", host)
    rule = F.arrow_udf(_rules, "string")("wrapper").alias("wrapper")
    # Written first, so that Spark knows the size and joins without moving the pages if it is small.
    rules = saved(infer_wrappers(pages).select("host", rule), "page-rules")

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, rules in batches:
            known = {rule: Rule(*json.loads(rule)) if rule else None for rule in rules.unique().to_pylist()}
            yield pa.array(
                [main_text(page, known[rule]) for page, rule in zip(htmls.to_pylist(), rules.to_pylist(), strict=True)],
                pa.string(),
            )

    return (
        pages.join(rules, "host", "left")
        .withColumn("text", F.arrow_udf(extract, "string")("html", "wrapper"))
        .drop("host", "wrapper")
    )


def _rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for wrappers in batches:
        yield pa.array([json.dumps(main_part(json.loads(w))) for w in wrappers.to_pylist()], pa.string())
