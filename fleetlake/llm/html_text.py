"""Main text of web pages: flat text blocks judged by a small decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands in a tag after its name.  Quotes open only behind an equals sign, and a tag
#: ends before the next one begins, so that broken markup is never searched twice.
_REST = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
#: Comments, elements that hold no prose, and tags.  What is never closed ends with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|noscript|template|textarea|select|svg|iframe)\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9]*)({_REST})>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements inside a line of text; a ``br`` is white space.  All others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that may surround several blocks.
OUTER = frozenset("article aside body button div footer form header main nav section td ul ol dl table".split())
BOILERPLATE = frozenset("aside button footer form nav".split())
#: Elements of running text.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
#: Elements that never hold anything, marked or not.
EMPTY = frozenset("area base col embed hr img input link meta source track wbr".split())
#: Whole names in a class, id or role of an element that is not the article: ``sidebar``,
#: ``site-footer`` or ``comment-list``, but not ``has-sidebar`` or ``entry-header``.
MARKS = re.compile(
    r"(?:(?:site|global|top|bottom|left|right|primary|secondary|main|page|post|entry|article|blog|google)[-_])?"
    r"(?:ads?|adsbygoogle|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|gdpr|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|paywall|popup|promo|promotion|recommended|related|search|shar(?:e|ing)|sidebar|signup|social|"
    r"sponsor(?:ed)?|subscribe|widget)"
    r"(?:[-_](?:area|articles|banner|bar|block|box|buttons?|consent|container|content|form|icons|inner|items?|links?|list|menu|"
    r"modal|nav|news|notice|popup|posts|section|signup|slot|stories|thread|unit|widgets?|wrap|wrapper))*[-_]?[0-9]*"
    r"|(?:(?:site|global|top)[-_])?(?P<head>header|masthead)(?:[-_](?:area|bar|container|inner|wrap|wrapper))?"
)


class Block(NamedTuple):
    """A stretch of text: its words, how many of them are links, whether it is a paragraph or the like, and where it stands.

    ``share`` compares the running text around it with the element that holds most;
    it is 0 for what is marked as something else than the article.
    """

    text: str
    words: int
    linked: int
    prose: bool
    article: bool
    marked: bool
    share: float


class Element(NamedTuple):
    """An outer element: its name, the place of the one around it, and what it says of itself."""

    name: str
    parent: int
    article: bool
    marked: bool


def is_marked(name: str, attributes: str, article: bool) -> bool:
    """Whether an element names itself as something else than the article.

    The class of a ``body`` tells of the whole page, and a header inside the
    article holds its headline.
    """
    if name in BOILERPLATE or (name == "header" and not article):
        return True
    named = [MARKS.fullmatch(w) for x in NAMES.findall(attributes) for w in "".join(x).lower().split()]
    return name != "body" and any(m and not (article and m["head"]) for m in named)


def marked_elements(elements: list[Element], words: list[int]) -> list[bool]:
    """Which elements are, or stand in, something else than the article.

    ``words`` counts the words right inside each element.  Wrappers of the page do
    not pass their mark on: a form with most of its words, whatever holds the
    ``main`` element, and, where no article stands free of marks, whatever holds
    the largest one, unless more text than it has stands free.
    """
    total, holds = words[:], [False] * len(elements)
    for i in range(len(elements) - 1, -1, -1):
        e = elements[i]
        if e.parent >= 0:
            total[e.parent] += total[i]
            holds[e.parent] |= holds[i] or (e.name == "main" and not e.marked)
    page = sum(words)

    def passed_on() -> list[bool]:
        marked: list[bool] = []
        for e, wrapper in zip(elements, holds):
            marked.append((e.marked and not wrapper) or (e.parent >= 0 and marked[e.parent]))
        return marked

    holds = [h or (e.name == "form" and 2 * n > page) for e, h, n in zip(elements, holds, total)]
    marked = passed_on()
    articles = [i for i, e in enumerate(elements) if e.name == "article" and not e.marked and total[i]]
    if articles and all(marked[i] for i in articles):
        largest = max(articles, key=total.__getitem__)
        if total[largest] >= sum(n for n, m in zip(words, marked) if not m):
            at = elements[largest].parent
            while at >= 0:
                holds[at] = True
                at = elements[at].parent
            marked = passed_on()
    return marked


def text_blocks(page: str) -> list[Block]:
    """The page's text in page order, cut wherever a block-level element starts or ends."""
    found: list[tuple[str, int, int, bool, int]] = []  # text, words, linked words, prose, outer element
    elements = [Element("", -1, False, False)]
    open_ = [0]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link, end, inside = False, 0, ""

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, len(text.split()), len(html.unescape(" ".join(linked)).split()), inside in PROSE, open_[-1]))
        parts.clear()
        linked.clear()

    for m in MARKUP.finditer(page):
        if m.start() > end:
            parts.append(page[end : m.start()])
            if in_link:
                linked.append(parts[-1])
        end = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            parts.append(" ")
        elif name:
            # Whatever names itself as something else stands for itself, also in a line of text.
            article = elements[open_[-1]].article
            marked = not m[2] and name not in EMPTY and is_marked(name, m[4], article)
            outer = name in OUTER or marked or opened[name]
            if name in INLINE and not outer:
                continue
            close()
            inside = "" if m[2] else name
            if outer and m[2] and opened[name]:
                while elements[open_[-1]].name != name:
                    opened[elements[open_.pop()].name] -= 1
                opened[elements[open_.pop()].name] -= 1
            elif outer and not m[2]:
                if name == "p" and elements[open_[-1]].name == "p":
                    opened[elements[open_.pop()].name] -= 1
                elements.append(Element(name, open_[-1], article or name in ("article", "main"), marked))
                open_.append(len(elements) - 1)
                opened[name] += 1
    parts.append(page[end:])
    close()
    words = [0] * len(elements)
    for _, n, _, _, at in found:
        words[at] += n
    marked = marked_elements(elements, words)
    # Lists and tables belong to the element that holds them.
    home = list(range(len(elements)))
    for i, e in enumerate(elements):
        if e.name in ("ul", "ol", "dl", "table", "p") and e.parent >= 0:
            home[i] = home[e.parent]
    text_of: Counter[int] = Counter()
    for _, n, links, _, at in found:
        text_of[home[at]] += 0 if marked[at] else n - links
    most = max(text_of.values(), default=0) or 1
    share = [0.0 if m else text_of[h] / most for h, m in zip(home, marked)]
    return [Block(text, n, links, prose, elements[at].article, marked[at], share[at]) for text, n, links, prose, at in found]


FEATURES = (
    "marked", "article", "article on page", "prose", "share", "words", "link density", "words before", "density before", "words after", "density after",
)


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its place, its words and links, and its neighbours'."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    held = any(b.article and not b.marked for b in blocks)
    place = np.array([(b.marked, b.article, held, b.prose, b.share) for b in blocks], dtype=float).reshape(-1, 5)
    return np.hstack([place, own, np.vstack([none, own[:-1]])[: len(own)], np.vstack([own[1:], none])[: len(own)]])


_SENTENCE = "The council met on Monday to discuss the plans for the new bridge and heard from many people who live nearby. "
_LONG = _SENTENCE * 2
_MENU = '<li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">About us</a></li>'
#: Small pages made up for training, in common layouts, with 1 for each block that
#: belongs to the article and 0 for each that does not.
LABELLED_PAGES = [
    (f"<nav>{_MENU}</nav><div class=ad>Buy now and save.</div><article><h1>New bridge</h1><p>{_LONG}</p><p>Yes.</p></article>"
     "<footer>&copy; 2020 The Gazette</footer>", "0000" "111" "0"),
    (f"<header><h2>The Gazette</h2></header><main><h1>Town news</h1><p>{_LONG}</p><p>Short one.</p><ul><li>First point</li>"
     f"<li><a href=/x>A source</a></li></ul><section class=comments><p>{_LONG}</p><p>I agree.</p></section></main>"
     f"<aside><p>{_LONG}</p></aside>", "0" "11111" "00" "0"),
    (f"<div>{_MENU}</div><div><p>{_LONG}</p><p>{_LONG}</p></div><div>Contact</div><div><a href=/t>Terms</a></div>", "000" "11" "00"),
    (f"<div class=cookie-notice><p>{_LONG}</p></div><div><h1>Bridge</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_LONG}</p></div>"
     f"<div>{_MENU}</div><form><p>Your name</p><p>{_LONG}</p></form>", "0" "1111" "000" "00"),
    (f"<article><p>{_LONG}</p><aside>Read more</aside><p>He left.</p><p><a href=/y>The full report</a></p><p>{_LONG}</p></article>"
     f"<p><a href=/z>{_LONG}</a></p>", "10111" "0"),
    ("<div>Gazette</div><article><h1>Notes</h1><p>One.</p><p>Two.</p><p><a href=/q>Three</a></p><p>Four.</p></article>"
     "<div>Print</div><div>Top</div><p>Our town.</p>", "0" "11111" "000"),
    (f"<body class='right-sidebar search'><form id=aspnetForm><div class=site-header>Gazette</div><article><header class=entry-header><h1>Bridge</h1>"
     f"</header><p>{_LONG}</p><p>Yes.</p></article><div class=right-sidebar><p>{_LONG}</p></div></form></body>", "0" "111" "0"),
    (f"<div class=sidebar><nav>{_MENU}</nav><main><div class=header><h1>Bridge</h1></div><p>{_LONG}</p><div class=related-posts>More</div></main></div>",
     "000" "11" "0"),
    (f"<div class=has-sidebar><h1>New bridge</h1><p>{_LONG}</p><p>{_LONG}</p></div><div class=comment-list><p>{_LONG}</p><p>{_LONG}</p>"
     f"<p>{_LONG}</p></div><div class=sidebar><p>{_LONG}</p><p>{_LONG}</p></div>", "111" "000" "00"),
    # Pages that no element divides into the article and the rest.
    (f"<ul>{_MENU}</ul><div><h1>Notes</h1><p>It rained.</p><p>The bus was late again.</p><p>We went home.</p></div><div>Gazette</div>", "000" "1111" "0"),
    (f"<div>{_MENU}</div><h1>How to plant</h1><p>You need:</p><ul><li>a spade</li><li>some water</li></ul><p>Good luck.</p><div>Imprint</div>",
     "000" "11111" "0"),
    (f"<div><a href=/>Gazette</a></div><div><h2>Bridge</h2><p>{_LONG}</p><ul><li>One lane</li><li><a href=/p>The plan</a> in full</li></ul><p>He left.</p>"
     f"</div><div><p>The Gazette, 1 High Street</p><p><a href=/i>Imprint</a></p></div>", "0" "11111" "00"),
    (f"<table><tr><td>{_MENU}</td><td><h1>Bridge</h1><p>{_LONG}</p><p>Yes.</p></td><td><p>Weather: rain</p></td></tr></table>", "000" "111" "0"),
    (f"<div>{_MENU}</div><div>Bridge news<br>{_LONG}<br>He left.</div><div>All prices in pounds</div>", "000" "1" "0"),
    (f"<div><div><h1>Bridge</h1></div><div><p>{_LONG}</p><blockquote>I agree.</blockquote><h2>Costs</h2><p>They rose.</p></div></div>"
     f"<div><p>Call us</p></div><div>{_MENU}</div>", "1" "1111" "0" "000"),
    ("<p>A small page.</p>", "1"),
    ("<h1>Notes</h1><p>One.</p><p>Two.</p><p><a href=/z>Next page</a></p>", "1110"),
    (f"<div>{_MENU}</div><div><section><h2>Past</h2><p>{_LONG}</p></section><section><h2>Now</h2><p>It stands.</p></section></div>"
     "<div>&copy; 2020 The Gazette</div>", "000" "11" "11" "0"),
    (f"<main><h1>Bridge</h1><p>{_LONG} <span class=ad-slot>Buy now.</span></p><p>He left.</p><button>Reply</button><ins class=adsbygoogle>Cheap</ins>"
     "<p class=notice>We use cookies.</p><p>So did she.</p></main>", "11" "0" "1" "000" "1"),
    (f"<ul>{_MENU}</ul><h1>New bridge</h1><p>{_LONG}</p><p>Yes.</p>", "000" "111"),
    (f"<p><a href=/>The Gazette</a></p><h1>Bridge</h1><p>{_LONG}</p><p>See <a href=/m>the map</a>.</p><ul>{_MENU}</ul>", "0" "111" "000"),
    (f"<article><h1>Bridge</h1><p>{_LONG}</p><ul><li>Steel</li><li>Stone</li></ul></article>", "1111"),
    (f"<article><p>{_LONG}</p><table><tr><th>Length</th><td>90 m</td></tr><tr><th>Width</th><td>8 m</td></tr></table></article>", "1" "1111"),
    (f"<main><section><h2>Plans</h2><p>{_LONG}</p></section><section><h2>Costs</h2><p>None.</p></section></main><div>Gazette</div>", "11" "11" "0"),
    (f"<main><h1>Bridge</h1><p>{_LONG}</p><div class=promo><p>{_LONG}</p></div><p>He left.</p></main>", "11" "0" "1"),
]


class Split(NamedTuple):
    """Rows with ``feature`` at most ``most`` go to ``low``; leaves are the share of article blocks."""

    feature: int
    most: float
    low: "Split | float"
    high: "Split | float"


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 4) -> Split | float:
    """A decision tree that splits where the Gini impurity falls most and leaves ``least`` rows on either side."""
    best = (float(np.var(y) * len(y)) - 1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        values = np.unique(x[:, f])
        for most in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= most
            if min(low.sum(), (~low).sum()) < least:
                continue
            left = float(np.var(y[low]) * low.sum() + np.var(y[~low]) * (~low).sum())
            if left < best[0] - 1e-9:
                best = (left, (f, float(most), low))
    if best[1] is None:
        return float(y.mean())
    f, most, low = best[1]
    return Split(f, most, grow_tree(x[low], y[low], depth - 1, least), grow_tree(x[~low], y[~low], depth - 1, least))


@lru_cache(maxsize=1)
def trained_tree() -> Split | float:
    # Each layout with paragraphs of three lengths, so that none stands for a layout.
    pages = [(features(text_blocks(page.replace(_LONG, _SENTENCE * n))), labels) for page, labels in LABELLED_PAGES for n in (1, 2, 6)]
    return grow_tree(np.vstack([x for x, _ in pages]), np.array([float(c) for _, labels in pages for c in labels]))


def main_text(page: str | None) -> str:
    """The blocks that the tree takes for the article, in page order, with an empty line between them."""
    blocks, kept = text_blocks(page or ""), []
    for block, row in zip(blocks, features(blocks).tolist()):
        node = trained_tree()
        while isinstance(node, Split):
            node = node.low if row[node.feature] <= node.most else node.high
        if node >= 0.5:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """``keys`` of each page with its main ``text`` and ``n_chars``, its code points.

    Null and empty pages, and pages without an article, have an empty text;
    repeated rows come back as often as they stand in ``pages``; an empty table
    gives an empty result.  Other columns are left out.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    found = pages.select(*[F.col(k) for k in keys], extract(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
