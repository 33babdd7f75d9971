"""Main text of web pages by composite text density.

Menus, footers, adverts, comments and the like are cut out where the markup
names them.  Every element left gets a density: its characters per tag, lowered
where many of them are link text.  The subtree whose children have the largest
sum of densities holds the main text.  The least density on the way from it up
to the body is the threshold for the rest of the page: wherever an element is at
least as dense, the subtree with the largest sum in it belongs to the text as
well.  An article or main element around a chosen subtree is taken whole.

A form may be a small part of a page, such as a search box, or wrap all of it.
Small forms are cut out, unless most of the page's text stands in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_QUOTED = re.compile(r"""("[^"]*"|'[^']*')""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav footer header aside button select dialog menu head svg object video audio canvas".split())
#: A form is small if it has fewer characters outside links than this, and less than this share of the page's.
FORM_CHARS, FORM_SHARE = 500, 0.25
#: Words in class, id and role that name such parts of a page.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "menubar breadcrumb breadcrumbs pagination pager header masthead footer contentinfo complementary sidebar aside "
    "widget widgets cookie cookies consent gdpr notice notices alert popup modal dialog overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended comment comments respond replies disqus "
    "toolbar".split())
#: Words that say where or what kind of box a part is.  Beside any other word, as in ``social-policy``, a name tells
#: what the text is about, and its density decides.
LAYOUT_NAMES = frozenset(
    "area article bar block body bottom box button buttons center col column container content entry form global group "
    "holder icon icons inner item items left link links list main mobile module outer page panel post posts primary "
    "reader readers right row secondary section site slot sticky story text thread top unit user wrap wrapper zone".split())
#: An open element of the second kind ends when one of the first kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table td th body html article main section div".split())
_LANDMARKS = _SCOPES | {"p"} | ENDS.keys()


class Node:
    __slots__ = ("tag", "parent", "landmark", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: "Node | None"):
        self.tag, self.parent, self.parts = tag, parent, []
        #: The nearest element, this one included, that can end by itself or keeps others from ending.
        self.landmark: Node = self if parent is None or tag in _LANDMARKS else parent.landmark
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if _HIDDEN.search(_QUOTED.sub("", attributes)) or _NO_DISPLAY.search(attributes):
        return True
    for _, *values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = re.split(r"[-_]+", name)
            if words[0] in ("has", "with", "no", "without") or not all(
                    w in ASIDE_NAMES or w in LAYOUT_NAMES or not w or w.isdigit() for w in words):
                continue
            if words[0] in ASIDE_NAMES or words[-1] in ASIDE_NAMES:
                if tag not in ("main", "article") or "comment" in name:
                    return True
    return False


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree without its asides, and its nodes, parents first.

    An element is left once, and no tag looks further up than the elements that it
    closes, so the time is linear however deep a broken page nests.
    """
    body = Node("body", None)
    nodes, at, cut, place = [body], body, None, 0
    opened: Counter[str] = Counter()
    lower = None

    def leave_to(outer: Node) -> None:
        nonlocal at, cut
        while at is not outer:
            opened[at.tag] -= 1
            cut = None if at is cut else cut
            at = at.parent

    while match := _TAG.search(page, place):
        if match.start() > place and cut is None:
            at.parts.append(html.unescape(page[place:match.start()]))
        place = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            if tag == "body" and not closing:
                leave_to(body)
            continue
        if closing:
            if opened[tag]:
                node = at
                while node.tag != tag:
                    node = node.parent
                leave_to(node.parent)
            elif tag == "p" and cut is None:
                at.parts.append(" ")
            continue
        if tag in RAW:
            lower = page.lower() if lower is None else lower
            end = lower.find(f"</{tag}", place) if len(lower) == len(page) else page.find(f"</{tag}", place)
            place = len(page) if end < 0 else end
            continue
        if tag in VOID:
            if cut is None and tag in ("br", "hr"):
                at.parts.append(" ")
            continue
        leave_to(_implied(at, tag))
        node = Node(tag, at)
        if cut is None:
            if _is_aside(tag, attributes):
                at.parts.append(" ")
                cut = node
            else:
                at.parts.append(node)
                nodes.append(node)
        if not attributes.endswith("/") or tag in ("p", "div", "a", "span"):
            at = node
            opened[tag] += 1
        elif cut is node:
            cut = None
    if place < len(page) and cut is None:
        at.parts.append(html.unescape(page[place:]))
    return body, nodes


def _implied(at: Node, tag: str) -> Node:
    """Where a new element goes once the elements that it ends are closed."""
    if tag in INLINE:
        return at
    ended = ENDS.get(tag, {"p"})
    node = at.landmark
    while node.parent is not None and node.tag not in ended:
        if node.tag in _SCOPES:
            return at
        node = node.parent.landmark
    if node.parent is None:
        return at
    # A new row ends the last row together with its cell.
    return node.parent.parent if tag == node.parent.tag == "tr" else node.parent


def _count(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        own = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags


def _without_small_forms(nodes: list[Node]) -> list[Node]:
    """Cut small forms without an article or main element out of a counted tree, if most text is elsewhere."""
    wrapping = set()
    for node in nodes:
        if node.tag in ("article", "main"):
            while node is not None and node not in wrapping:
                wrapping.add(node)
                node = node.parent
    plain = {node: node.chars - node.link_chars for node in nodes if node.tag == "form" or node.parent is None}
    page = plain.pop(nodes[0])
    small = {node for node, n in plain.items()
             if node not in wrapping and (n < min(FORM_CHARS, FORM_SHARE * page) or not n)}
    if 2 * sum(plain[node] for node in small) > page:
        return nodes
    gone, left = set(), []
    for node in nodes:
        if node in small or node.parent in gone:
            gone.add(node)
        else:
            left.append(node)
    for up in {node.parent for node in small}:
        up.parts = [" " if isinstance(x, Node) and x in small else x for x in up.parts]
    for node in left:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    _count(left)
    return left


def _measure(nodes: list[Node]) -> None:
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if not node.chars:
            continue
        tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = log(node.chars / plain * links + linked * node.chars + e)
        node.density = node.chars / tags * log(max(node.chars / links * tags / link_tags, 1)) / log(base)
    for node in nodes[1:]:
        node.parent.total += node.density


def _weight(node: Node) -> tuple[float, int]:
    return (node.total if node.parent is None else node.total or node.density), -node.tags


def _chosen(nodes: list[Node]) -> set[Node]:
    """The subtrees that hold the main text."""
    peaks = {node: node for node in nodes}
    for node in reversed(nodes[1:]):
        peaks[node.parent] = max(peaks[node.parent], peaks[node], key=_weight)
    best = node = max(nodes, key=_weight)
    threshold = best.density
    while node is not None:
        threshold = min(threshold, node.density)
        node = node.parent
    articles: dict[Node | None, Node | None] = {None: None}
    for node in nodes:
        articles[node] = articles[node.parent] or (node if node.tag in ("article", "main") else None)
    dense = [peaks[node] for node in nodes[1:] if node.chars and node.density >= threshold]
    return {articles[node] or node for node in (best, *dense)}


def _write(body: Node, chosen: set[Node]) -> str:
    """The chosen subtrees and the loose text beside them in page order, with a blank at both ends of every block."""
    beside = {node.parent for node in chosen}
    out: list[str] = []
    waiting: list = [(body, body in chosen)]
    while waiting:
        x, inside = waiting.pop()
        if isinstance(x, str):
            out.append(x)
            continue
        parts = x.parts if x.tag in INLINE else [" ", *x.parts, " "]
        loose = inside or x in beside
        waiting.extend((part, inside or part in chosen) for part in reversed(parts)
                       if loose or not isinstance(part, str) or part == " ")
    return "".join(out)


def main_text(page: str) -> str:
    """The main text of one page, with single blanks; empty if it has none."""
    body, nodes = parse(page)
    _count(nodes)
    nodes = _without_small_forms(nodes)
    _measure(nodes)
    return " ".join(_write(body, _chosen(nodes)).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or empty page, and one that is all menus and notices, has
    the text ''.  Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
