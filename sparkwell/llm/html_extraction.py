"""Main text of web pages, from a graphical model over the tree of page elements."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkwell.llm.labelled_pages import LABELLED_PAGES

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")

# Elements without an end tag, with text that is not markup, of drawings and formulas (empty if
# their tag ends in a slash), within a line of text, and those whose start ends an open element
# of the same group.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg xmp".split())
MATH = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                 "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var object".split()) | MATH
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("ul ol dl table select div article section main aside nav body html".split())

# What the model sees of an element: the group of its tag, telling words in its class, id and
# role, and the shape of its own text.
CONTROLS = frozenset("head nav footer aside form button select option label fieldset dialog menu header".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li td th dt dd figcaption caption".split())
MAIN = frozenset("article main".split())
AROUND = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                   "contentinfo cookie cookies consent copyright disqus footer form header login masthead menu modal nav "
                   "navbar navigation newsletter notice notification pager pagination popup privacy promo promotion related "
                   "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags "
                   "toolbar widget".split())
# Words that may stand beside those in a name; "share-buttons" is around the text, "share-price" isn't.
BESIDE = frozenset("area bar block bottom box button buttons container global group inner item items left link links list main page "
                   "panel post posts primary right section secondary site social top wrap wrapper".split())
WITHIN = frozenset("article body content entry main post story text".split())
FEATURES = ("always", "control", "prose", "main", "named around", "named within", "mostly links",
            "links in main", "long text")


@dataclass
class Node:
    """A block element: the node above it, its features, the text directly in it, and whether it lies
    in an element for the main content."""

    parent: int
    tag: str
    names: str
    skipped: bool
    inside: bool = False
    chars: int = 0
    linked: int = 0

    def features(self) -> tuple[float, ...]:
        names = [set(WORD.findall(name)) for name in self.names.split()]
        around = any(words & AROUND and words <= AROUND | BESIDE for words in names)
        words, links = set().union(*names), 2 * self.linked > self.chars
        return (1.0, float(self.tag in CONTROLS), float(self.tag in PROSE), float(self.tag in MAIN), float(around),
                float(not around and bool(words & WITHIN)), float(links), float(links and self.inside),
                float(self.chars > 60))


@dataclass
class Page:
    """The block elements of a page in page order, and its text blocks with the element of each."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page's elements and text blocks; bad markup never fails.

    Scripts, styles and other text that is not shown are left out. Inside a block, white
    space is one space; a line break counts as white space.
    """
    page = Page([Node(-1, "html", "", False)])
    stack: list[tuple[str, int]] = [("html", 0)]
    text: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            node = page.nodes[stack[-1][1]]
            node.chars += len(joined)
            node.linked += min(linked, len(joined))
            page.blocks.append((stack[-1][1], joined))
        text.clear()
        linked = 0

    def pop(depth: int) -> None:
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        del stack[depth:]

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(piece)

    while at < len(source):
        found = TAG.search(source, at)
        if not found:
            break
        add(source[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                pop(depth)
        elif tag in VOID:
            text.append(" " if tag in ("br", "hr", "wbr") and tag != "wbr" else "")
        elif found[3].endswith("/") and (tag == "svg" or tag in MATH):
            continue
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            if tag == "xmp":  # shown as it is written
                add(html.escape(source[at:end.start() if end else len(source)]))
            if end or tag != "svg":
                at = end.end() if end else len(source)
        elif tag in INLINE:
            stack.append((tag, stack[-1][1]))
        elif tag != "html":
            closes = ENDS.get(tag, ()) or ({"p"} if tag not in ("button", "option", "label") else ())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in closes:
                    pop(k)
                    if tag != "tr":
                        break
                elif stack[k][0] in SCOPES:
                    break
            flush()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(found[3])).lower() if found[3] else ""
            above = stack[-1][1]
            page.nodes.append(Node(above, tag, names, tag == "head" or "data-skip" in found[3] or page.nodes[above].skipped,
                                   tag in MAIN or page.nodes[above].inside))
            stack.append((tag, len(page.nodes) - 1))
    add(source[at:])
    pop(1)
    flush()
    return page


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


@dataclass(frozen=True)
class ContentModel:
    """Weights of :data:`FEATURES` towards main text, and potentials by (parent's, child's) label."""

    weights: tuple[float, ...]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, parents: list[int], features: list[tuple[float, ...]]) -> tuple[list[float], list[list[float]]]:
        """Each node's probability of main text, and the expected number of edges by label pair.

        Sum-product on the tree: messages go up from the leaves, then down from the root.
        """
        n, pairs = len(parents), self.pairs
        up = [[0.0, sum(w * x for w, x in zip(self.weights, f))] for f in features]
        sent = [[0.0, 0.0]] * n
        for v in range(n - 1, 0, -1):
            sent[v] = [_log_sum(up[v][0] + pairs[p][0], up[v][1] + pairs[p][1]) for p in (0, 1)]
            up[parents[v]][0] += sent[v][0]
            up[parents[v]][1] += sent[v][1]
        belief = [up[0]] * n
        edges = [[0.0, 0.0], [0.0, 0.0]]
        for v in range(1, n):
            above = belief[parents[v]]
            joint = [[above[p] - sent[v][p] + pairs[p][c] + up[v][c] for c in (0, 1)] for p in (0, 1)]
            total = _log_sum(_log_sum(*joint[0]), _log_sum(*joint[1]))
            belief[v] = [_log_sum(joint[0][c], joint[1][c]) - total for c in (0, 1)]
            for p in (0, 1):
                for c in (0, 1):
                    edges[p][c] += math.exp(joint[p][c] - total)
        return [math.exp(b[1] - _log_sum(*b)) for b in belief], edges

    def main_text(self, source: str | None) -> str:
        """The blocks of a page whose elements are likelier main text than not, a line each."""
        page = parse(source or "")
        likely, _ = self.marginals([v.parent for v in page.nodes], [v.features() for v in page.nodes])
        return "\n".join(text for node, text in page.blocks if likely[node] >= 0.5)


def fit_content_model(pages: Iterable[str] = LABELLED_PAGES, steps: int = 1000, rate: float = 1.0,
                      ridge: float = 5e-4) -> ContentModel:
    """Fit the model to labelled pages by maximum likelihood.

    The gradient is exact: observed features and edges less those expected under the
    marginals. An element above main text counts as main text itself, so that text below
    an element that is not hardly ever is.
    """
    trees = []
    for source in pages:
        nodes = parse(source).nodes
        trees.append(([v.parent for v in nodes], [v.features() for v in nodes], [int(not v.skipped) for v in nodes]))
    size = sum(len(t[0]) for t in trees)
    weights, pairs = [0.0] * len(FEATURES), [[0.0, 0.0], [0.0, 0.0]]
    speed = [0.0] * (len(FEATURES) + 4)
    for _ in range(steps):
        model = ContentModel(tuple(weights), tuple(map(tuple, pairs)))
        slope, edge = [-ridge * w * size for w in weights], [[-ridge * x * size / 4 for x in row] for row in pairs]
        for parents, features, labels in trees:
            likely, expected = model.marginals(parents, features)
            for f, y, p in zip(features, labels, likely):
                for k, x in enumerate(f):
                    slope[k] += x * (y - p)
            for v in range(1, len(parents)):
                edge[labels[parents[v]]][labels[v]] += 1
            for p in (0, 1):
                for c in (0, 1):
                    edge[p][c] -= expected[p][c]
        speed = [0.95 * v + rate * g / size for v, g in zip(speed, [*slope, *edge[0], *edge[1]])]
        weights = [w + v for w, v in zip(weights, speed)]
        pairs = [[x + v for x, v in zip(row, speed[k:k + 2])] for row, k in zip(pairs, (len(weights), len(weights) + 2))]
    return ContentModel(tuple(weights), tuple(map(tuple, pairs)))


def extract_main_text(pages: DataFrame, model: ContentModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``, in place of ``html_col``.

    Whole pages are read in one pass without a shuffle; each block of text is a line. A null,
    empty or text-free page gives an empty text. Every row and other column stays; a column
    named ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept]
                       + [f"`{text_col}` string"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(page.as_py()) for page in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, text_col])

    return pages.select(*kept, html_col).mapInArrow(extract, schema)
