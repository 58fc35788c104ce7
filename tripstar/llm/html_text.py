"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags. A decision tree, trained on a small labelled table,
tells article text from boilerplate by each block's word count and link density, those of its
neighbours, and where the block stands.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Browsers never show the text in these.
_HIDDEN = frozenset("script style noscript template title iframe canvas audio video annotation annotation-xml desc metadata".split())
#: Formulas and drawings stand in the line of text; their inner tags only part words.
_FIGURES = frozenset("math svg".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img math svg object".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIDE_TAGS = frozenset("nav footer aside form button select textarea dialog menu header".split())
_MAIN_TAGS = frozenset("article main".split())
#: These end a formula or drawing that was never closed.
_OUTER = frozenset("blockquote dd div dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre section table ul".split()) | _SIDE_TAGS | _MAIN_TAGS
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert author-bio banner breadcrumb breadcrumbs byline comment comments consent cookie cookies disqus footer form header links masthead"
    " menu nav navbar navigation newsletter notice pagination popup promo related respond search share sharing sidebar social sponsor sponsored subscribe tags toc toolbar widget".split()
)
_MAIN_NAMES = frozenset("article content entry main post story".split())
#: With one of these in its name, a header is that of the article.
_TITLED_NAMES = frozenset("article entry post story".split())
#: Names such as "commentlist" and "commentbox", but not "commentary".
_COMMENTS = re.compile(r"comment(?!ary|ator)")
#: "has-sidebar" tells what an element holds, not what it is.
_HOLDS = re.compile(r"(?:^|(?<=[-_]))(?:has|with|without|no)[-_].*")
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "side", "main")


class _State(NamedTuple):
    """What the open elements say about the text inside them."""

    tag: str = ""
    side: bool = False
    main: bool = False
    link: bool = False
    figure: bool = False
    #: Numbers of open elements that are side parts unless they go round the whole page.
    around: tuple[int, ...] = ()


class _Place:
    """Open elements, innermost last."""

    def __init__(self):
        self.open = [_State()]
        self.entered = 0
        self.titled: set[int] = set()

    def enter(self, tag: str, attributes: str) -> None:
        _, side, main, link, figure, around = self.open[-1]
        self.entered += 1
        if tag == "h1":
            self.titled.update(around)
        if tag not in ("html", "body"):
            names = {_HOLDS.sub("", n) for m in _NAMES.finditer(attributes) for x in m.groups() if x for n in x.lower().split()} if attributes else set()
            parts = {w for n in names for w in re.split("[-_]", n)} | names
            # an article's own header holds its title
            titles = {"header"} if main or not _TITLED_NAMES.isdisjoint(parts) else set()
            sure = (tag in _SIDE_TAGS and tag != "form" and tag not in titles) or not _SIDE_NAMES.isdisjoint(names - titles - {"form"})
            if not sure and (tag == "form" or not _SIDE_NAMES.isdisjoint(parts - titles) or any(map(_COMMENTS.match, parts))):
                around = (*around, self.entered)
            side = side or sure
            main = main or tag in _MAIN_TAGS or not _MAIN_NAMES.isdisjoint(parts)
        self.open.append(_State(tag, side, main, link or tag == "a", figure or tag in _FIGURES, around))

    def leave(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return


def _page_wide(blocks: list[tuple[str, int, int, _State]], titled: set[int]) -> set[int]:
    """Elements that go round the page: most words are inside, and its title or first free prose too."""
    inside, first = Counter(), {}
    for k, (_, words, _, state) in enumerate(blocks):
        for element in state.around:
            inside[element] += words
            first.setdefault(element, k)
    half = sum(b[1] for b in blocks) / 2
    large = {element for element, words in inside.items() if words > half}
    prose = (k for k, (_, words, linked, state) in enumerate(blocks) if words >= 10 and 3 * linked < words and not state.side and large.issuperset(state.around))
    start = next(prose, len(blocks)) if large else 0
    return {element for element in large if element in titled or first[element] <= start}


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks of a page in order: (text, words, words in links, side part, main part)."""
    place, found, parts, linked, at = _Place(), [], [], 0, 0
    state, unclosed = place.open[-1], set()

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, text.count(" ") + 1, linked, state))
        parts, linked = [], 0

    end = len(page)
    while at < end:
        match = _TAG.search(page, at)
        stop = match.start() if match else end
        if stop > at:
            if not parts:
                state = place.open[-1]
            parts.append(page[at:stop])
            if place.open[-1].link:
                linked += len(page[at:stop].split())
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if place.open[-1].figure and tag in _OUTER:
            while place.open[-1].figure:
                place.open.pop()
        if tag == "br" or (place.open[-1].figure and not match[1]):
            parts.append(" ")
        elif tag not in _INLINE and not place.open[-1].figure:
            close()
        if match[1]:
            place.leave(tag)
        elif tag in _HIDDEN and not match[3].endswith("/"):
            closing = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if closing:
                at = closing.end()
            elif tag in ("script", "style"):
                at = end
            else:
                unclosed.add(tag)
        elif tag not in _VOID and not (match[3].endswith("/") and (tag in _FIGURES or place.open[-1].figure)):
            if tag in ("p", "li", "tr", "td", "dd", "dt", "option") and place.open[-1].tag == tag:
                place.open.pop()  # these end where the next begins
            place.enter(tag, match[3])
    close()
    wide = _page_wide(found, place.titled)
    return [(text, words, links, s.side or not wide.issuperset(s.around), s.main) for text, words, links, s in found]


def block_features(blocks: list[tuple]) -> list[tuple[float, ...]]:
    """Feature rows of (..., words, words in links, side, main) blocks in page order.

    ``main`` is 1 inside the page's main element, -1 outside it and 0 on pages without one. A side part
    such as a main menu is not the main element.
    """
    has_main = any(b[-1] and not b[-2] for b in blocks)
    own = [(min(b[-4], 100), b[-3] / max(b[-4], 1)) for b in blocks]
    around = [(0, 0.0), *own, (0, 0.0)]
    return [(*own[k], *around[k], *around[k + 2], float(b[-2]), float(b[-1]) - (has_main and not b[-1])) for k, b in enumerate(blocks)]


def train_tree(spark: SparkSession, table: str | None = None) -> tuple:
    """Train the tree on labelled blocks and return it as nested (feature, threshold, left, right).

    The table is text with one block a line: page, words, words in links, side, main, label. It
    defaults to the one that comes with the library.
    """
    table = table or (resources.files("tripstar.llm") / "labelled_blocks.csv").read_text()
    pages: dict[str, list[list[int]]] = {}
    for line in table.splitlines()[1:]:
        page, *values = line.split(",")
        pages.setdefault(page, []).append([int(v) for v in values])
    rows = [(Vectors.dense(f), float(b[-1])) for blocks in pages.values() for f, b in zip(block_features([b[:-1] for b in blocks]), blocks, strict=True)]
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=2, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))

    def plain(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._java_obj.rootNode())


def _is_main(tree: tuple | bool, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(page: str | None, tree: tuple) -> str:
    """Blocks that the tree takes for the article, joined by spaces."""
    blocks = text_blocks(page or "")
    return " ".join(b[0] for b, f in zip(blocks, block_features(blocks), strict=True) if _is_main(tree, f))


def extracted_text(page: Column, tree: tuple) -> Column:
    """Main text of an html column; NULL, empty and textless pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), tree) for p in pages], pa.string())

    return extract(page)
