"""Read HTML as a tree of elements and take text out of it, block by block."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|iframe|template|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>|<[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_HINT = re.compile(r"""(?<![\w:-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[^\W\d_]+")
_ARTICLE = re.compile(r"<article\b", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
#: Elements whose start ends an open element of these names, up to the element that holds both.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
    "option": ({"option"}, {"select"}),
}
#: Parts of a page that are no article text: by element, and by class, id or role.
_ASIDE_ELEMENTS = frozenset(
    "nav footer aside form button select dialog menu head header object audio video canvas".split()
)
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disclaimer disqus footer header masthead menu modal nav"
    " navbar navigation newsletter notice notices pager pagination popup promo promotion related replies"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how an aside is shown. Any other word makes a name one of content:
#: "share-buttons" is an aside, "share-prices" is not.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons container fixed global icons inner left links main outer page"
    " panel posts primary right secondary section site slot sticky top unit wrap wrapper x".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper than this stand beside each other.
_DEEPEST = 200
_NEVER_ASIDE = frozenset("html body main article".split())


class Element:
    """An element with its content; `key` is its name and its class words without digits."""

    __slots__ = ("aside", "items", "key", "name")

    def __init__(self, name: str, attrs: str = "", in_article: bool = False):
        self.name, self.key = name, name
        self.aside = name in _ASIDE_ELEMENTS
        self.items: list[str | Element] = []
        if name in _NEVER_ASIDE or not attrs:
            return
        words: set[str] = set()
        for hint in _HINT.finditer(attrs):
            # The ids of headings and of an article's sections are link targets made from their titles.
            anchor = hint[1].lower() == "id" and (name in _HEADINGS or in_article and name == "section")
            for value in hint[2].strip("\"'").split():
                parts = {w.lower() for w in _PART.findall(value)}
                words |= parts
                self.aside = self.aside or not anchor and _names_aside(parts, in_article)
        self.key = ".".join([name, *sorted(words)])


def _names_aside(words: set[str], in_article: bool) -> bool:
    """Whether a class, id or role of these words names an aside as a whole."""
    asides = words & (_ASIDE_WORDS - {"header"} if in_article else _ASIDE_WORDS)
    return bool(asides) and words - asides <= _LAYOUT_WORDS


def parse(page: str) -> Element:
    """The element tree of a page. Missing and stray end tags are mended as browsers do.

    Comments, scripts, styles and the like leave nothing.
    """
    root = Element("#page")
    # Without an article element, the main element is the article.
    article = "article" if _ARTICLE.search(page) else "main"
    stack, at = [root], 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].items.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["end"]:
            if any(e.name == name for e in stack[1:]):
                while stack.pop().name != name:
                    pass
            continue
        names, bound = _ENDS.get(name, ({"p"}, {"td", "th", "li"}) if name in _BLOCKS else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                del stack[depth:]
                break
            if stack[depth].name in bound:
                break
        element = Element(name, token["attrs"], any(e.name == article for e in stack))
        # An article's own header holds its title.
        if name == "header" and any(e.name in ("article", "main") for e in stack):
            element.aside = False
        stack[-1].items.append(element)
        if name not in _VOID and not token["attrs"].endswith("/") and len(stack) < _DEEPEST:
            stack.append(element)
    if at < len(page):
        stack[-1].items.append(page[at:])
    return root


def blocks(element: Element, skip: frozenset[int] = frozenset()) -> Iterator[str]:
    """Text blocks of an element in page order, without its asides and the elements in `skip` (ids)."""
    run: list[str] = []
    todo: list[str | Element | None] = [element]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            run.append(item)
            continue
        if item is None or item.name in _BLOCKS or item.aside:
            text = _SPACE.sub(" ", html.unescape("".join(run))).strip()
            run = []
            if text:
                yield text
        if item is None:
            continue
        if item.name == "br":
            run.append(" ")
        if (not item.aside or item is element) and id(item) not in skip:
            if item.name in _BLOCKS:
                todo.append(None)
            todo.extend(reversed(item.items))
    if text := _SPACE.sub(" ", html.unescape("".join(run))).strip():
        yield text
