"""The main text of web pages by tree scoring.

A page becomes a small tree without menus, forms, adverts and the like.  Each paragraph
gives points for its length and commas to the elements above it, the more the closer, and
an element's points are discounted by the share of its text that lies in links.  The best
element leads to the article that encloses it, of which everything but lists of links is kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import text_of

# Elements that never hold a page's main text.
DROPPED = set("head header footer nav aside form button select textarea script style noscript template "
              "iframe svg canvas object menu dialog title".split())
# Words of a class or id that mark an element as no part of the main text.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# These also occur in the names of wrappers that say how the page is laid out.
LAYOUT_NAMES = set("banner footer header masthead menu nav navbar navigation sidebar toolbar".split())
# Inside an article these name its headline or a section of it, unless they hold links.
ARTICLE_PART_NAMES = set("header related".split())
# These hold the page or its article, whatever their names say.
ALWAYS_KEPT = set("html body main article".split())
RAW_TEXT = set("script style textarea title noscript iframe".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Words of a class or id that mark an element as holding the whole article.
CONTENT_NAMES = set("article content entry main post story".split())
# An element that ends by itself where one of the others begins, up to the element that bounds it.
SELF_CLOSING = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
NO_BOUNDS: tuple[set, set] = (set(), set())

MOST_LINKS = 0.5  # share of link text up to which an element is no list of links

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "doubts", "content", "points")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        names = _name_words(attributes) if attributes else set()
        self.tag, self.parent = tag, parent
        # Names that speak against an element; what else it holds may outweigh them.
        self.doubts = set() if tag in DROPPED or tag in ALWAYS_KEPT else names & DROPPED_NAMES
        self.dropped = tag in DROPPED or bool(self.doubts)
        self.content = tag in ("article", "main") or not names.isdisjoint(CONTENT_NAMES)
        self.children: list[Element | str] = []
        self.points = 0.0


def _name_words(attributes: str) -> set[str]:
    """The words of an element's class and id."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return {word.lower() for word in _NAME_WORD.findall(names)}


def parse(html: str) -> Element:
    """The page's tree.  Unclosed and stray tags are mended as browsers do in the common cases."""
    root = here = Element("", None)
    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            here.children.append(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            here = _closed(here, tag)
            continue
        if tag in BLOCKS:
            here = _closed(here, "p", BLOCKS - {"p"})
        ends, bounds = SELF_CLOSING.get(tag, NO_BOUNDS)
        for other in ends:
            here = _closed(here, other, bounds)
        element = Element(tag, here, found[3])
        here.children.append(element)
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            here = element
    here.children.append(html[at:])
    return root


def _closed(here: Element, tag: str, bounds: set | frozenset = frozenset()) -> Element:
    """Where the text goes on after the end of ``tag``: unchanged if none is open within ``bounds``."""
    node = here
    while node.parent is not None and node.tag != tag:
        if node.tag in bounds:
            return here
        node = node.parent
    return here if node.parent is None else node.parent


def blocks_of(top: Element) -> list[str]:
    """The texts of the blocks under an element, in page order."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    steps: list[Element | str | None] = [top]
    while steps:
        node = steps.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            line.append(node)
        elif not node.dropped:
            if node.tag == "br":
                line.append(" ")
            if node.tag in BLOCKS:
                end_block()
                steps.append(None)
            steps.extend(reversed(node.children))
    end_block()
    return blocks


def _measured(root: Element) -> tuple[list[Element], dict[Element, tuple[int, int, int]]]:
    """All kept elements, parents first, and the text length, link length and commas of each."""
    order, steps = [], [root]
    while steps:
        node = steps.pop()
        if not node.dropped:
            order.append(node)
            steps.extend(child for child in reversed(node.children) if isinstance(child, Element))
    sums: dict[Element, tuple[int, int, int]] = {}
    for node in reversed(order):
        length = links = commas = 0
        for child in node.children:
            if isinstance(child, str):
                length += len(child.strip())
                commas += child.count(",")
            elif child in sums:
                more, linked, other = sums[child]
                length, links, commas = length + more, links + linked, commas + other
        sums[node] = (length, length if node.tag == "a" else links, commas)
    return order, sums


def _restore_wrappers(root: Element) -> None:
    """Keep elements whose names speak against them if they wrap the article or are parts of it."""
    doubtful, steps, holders = [], [root], set()
    while steps:
        node = steps.pop()
        if node.doubts and node.doubts <= LAYOUT_NAMES | ARTICLE_PART_NAMES:
            node.dropped = False
            doubtful.append(node)
        if node.dropped:
            continue
        steps.extend(child for child in node.children if isinstance(child, Element))
        if node.content or node.tag == "h1":
            while node is not None and node not in holders:
                holders.add(node)
                node = node.parent
    if not doubtful:
        return
    _, sums = _measured(root)
    whole = sums[root][0] - sums[root][1]
    for node in doubtful:
        length, links, _ = sums[node]
        above = node.parent
        while above is not None and not above.content:
            above = above.parent
        is_part = above is not None and node.doubts <= ARTICLE_PART_NAMES and links <= MOST_LINKS * length
        node.dropped = not is_part and not (node in holders and length - links > whole / 2)


def main_text(html: str) -> str:
    """The main text of a page: its blocks joined by line feeds, empty if there is none."""
    root = parse(html)
    _restore_wrappers(root)
    order, sums = _measured(root)
    for node in order:
        length, _, commas = sums[node]
        if node.tag in ("p", "pre", "blockquote", "td", "li") and length:
            points, above, part = 1 + commas + length / 100, node.parent, 1.0
            while above is not None:
                above.points += points * part
                above, part = above.parent, part / 2
    if not order:
        return ""

    def score(node: Element) -> float:
        length, links, _ = sums[node]
        return node.points * (1 - links / length) if length else 0.0

    best = max(order, key=score)
    if not score(best):
        best = next((node for node in order if node.tag in ("article", "main")), root)

    def is_link_list(nodes: list[Element | str]) -> bool:
        length = links = 0
        for node in nodes:
            more, linked, _ = (len(node.strip()), 0, 0) if isinstance(node, str) else sums.get(node, (0, 0, 0))
            length, links = length + more, links + linked
        return links > MOST_LINKS * length

    top, above = best, best.parent
    while above is not None and not is_link_list([above]):
        if above.content or any(isinstance(child, Element) and child.tag in HEADINGS for child in above.children):
            top = above
        above = above.parent
    top, inner = top.parent or top, best
    while inner is not top:
        inner.parent.children = _without(is_link_list, inner.parent.children, inner)
        inner = inner.parent
    return "\n".join(blocks_of(top))


def _without(is_unwanted: Callable[[list], bool], children: list[Element | str], inner: Element) -> list[Element | str]:
    """The children without unwanted blocks and lines; ``inner`` stays."""
    kept: list[Element | str] = []
    line: list[Element | str] = []
    for child in children:
        if child is inner or isinstance(child, Element) and child.tag in BLOCKS:
            kept += [] if is_unwanted(line) else line
            kept += [child] if child is inner or not is_unwanted([child]) else []
            line = []
        else:
            line.append(child)
    return kept + ([] if is_unwanted(line) else line)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    A NULL or empty page has an empty text.  Repeated rows give repeated results; other
    columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        text_of(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py()) for html in batch.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return rows.mapInArrow(extract, rows.schema)
