"""The main text of web pages by a probabilistic model over their element trees.

Every block element is a variable: main text or not.  Its tag, names and links speak for one or the other,
and potentials between parents and children make neighbours agree.  Messages passed up and then down the
tree give each block's marginal.  All weights are trained from ``labelled_pages``.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled_pages import LABELLED_PAGES
from .words import batches_of, text_rows

#: Elements that start a block of their own; all others run on in the text around them.
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr
td th caption blockquote pre figure figcaption header footer nav aside form fieldset address details summary menu""".split())
#: Elements whose text is never shown as prose.
SILENT = frozenset("head title script style noscript template svg annotation annotation-xml iframe object select option textarea button canvas".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the key's kind ends where one of these starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Kinds of elements and of names (class, id or role) that the model tells apart.
_TAGS = [{"article"}, {"main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"form", "fieldset"}, {"p", "blockquote", "pre"},
         {"h1", "h2", "h3", "h4", "h5", "h6"}, {"html", "body"}]
_NAMES = [re.compile(names) for names in (
    r"article|content|post|entry|story|main|body|text", r"comment|reply|disqus|respons",
    r"(^|[\W_])(ads?|advert\w*|sponsor\w*|promo\w*|banner)($|[\W_])",
    r"nav|menu|breadcrumb|pagination|sidebar|widget|related|share|social|recommend|popular",
    r"footer|copyright|header|masthead|cookie|notice|consent|popup|modal|subscribe|newsletter|signup|login|search")]
#: Kinds of short texts that speak for themselves: copyright lines, and menus on one line.
_LINES = [re.compile(line, re.IGNORECASE) for line in (
    r"\u00a9|\bcopyright\b|\ball rights reserved\b", r"^\W*\w+( \w+)?(\s*[|\u00b7\u00bb>]\s*\w+( \w+)?)+\W*$")]
_LINE = 200
#: Places of the kinds that open an article, and of those that leave it.
_MAIN, _OTHER = (0, 1, len(_TAGS)), (2, 3, 5, 6, *range(len(_TAGS) + 1, len(_TAGS) + len(_NAMES)))
_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


class _Tree(HTMLParser):
    """Block elements in page order with their parents, features, and runs of text; labels only where the page has them."""

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.parents, self.features, self.labels = [-1], [self._describe("html", "")], [None]
        self.letters, self.linked, self.within = [0], [0], [False]
        self.runs: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.blocks: list[int] = []
        self.opened: Counter[str] = Counter()
        self.silent = self.links = 0
        self.feed(html)
        self.close()

    @staticmethod
    @functools.lru_cache(maxsize=10_000)
    def _describe(tag: str, names: str) -> tuple[float, ...]:
        return (*(float(tag in kind) for kind in _TAGS), *(float(bool(kind.search(names))) for kind in _NAMES))

    def _end(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.opened[tag] -= 1
        del self.open[depth:]
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if x]>`` are comments up to the next ``>``, as in browsers."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag, attrs):
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag == "html" or tag == "body" and self.opened[tag]:
            return
        while self.blocks:
            name = self.open[self.blocks[-1]][0]
            if not (name == "p" and tag in BLOCKS or tag in _ENDS.get(name, ())):
                break
            self._end(self.blocks[-1])
        node = self.open[-1][1]
        if tag in BLOCKS:
            values = dict(attrs)
            names = " ".join(values.get(name) or "" for name in ("class", "id", "role")).lower()
            label = values.get("data-main") if self.labelled else None
            self.parents.append(node)
            kinds = self._describe(tag, names)
            self.features.append(kinds)
            self.within.append(not any(map(kinds.__getitem__, _OTHER)) and (self.within[node] or any(map(kinds.__getitem__, _MAIN))))
            self.labels.append(self.labels[node] if label is None else int(label))
            self.letters.append(0)
            self.linked.append(0)
            node = len(self.parents) - 1
            self.blocks.append(len(self.open))
        self.open.append((tag, node))
        self.opened[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if self.opened[tag]:
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self._end(depth)

    def handle_data(self, data):
        if self.silent:
            return
        node = self.open[-1][1]
        if not self.runs or self.runs[-1][0] != node:
            self.runs.append((node, []))
        self.runs[-1][1].append(data)
        size = len(data.strip())
        self.letters[node] += size
        self.linked[node] += size if self.links else 0

    def table(self) -> np.ndarray:
        """A row of features for each block: kinds and names, and outside of articles also lines and the share of linked text."""
        letters, linked = self.letters.copy(), self.linked.copy()
        for node in range(len(self.parents) - 1, 0, -1):
            letters[self.parents[node]] += letters[node]
            linked[self.parents[node]] += linked[node]
        letters, linked = np.array(letters, float), np.array(linked, float)
        lines = np.zeros((len(letters), len(_LINES)))
        for node, parts in self.runs:
            if self.letters[node] <= _LINE:
                text = " ".join("".join(parts).split())
                lines[node] = np.maximum(lines[node], [bool(line.search(text)) for line in _LINES])
        outside = ~np.array(self.within)
        return np.c_[np.array(self.features), self.within, lines * outside[:, None], outside * linked / np.maximum(letters, 1), np.ones(len(letters))]


def _labels(tree: _Tree) -> list[int]:
    """Marks hold for all blocks below them; blocks around main text belong to it, all others don't."""
    labels = tree.labels.copy()
    for node in range(len(labels) - 1, 0, -1):
        if labels[node] == 1 and labels[tree.parents[node]] is None:
            labels[tree.parents[node]] = 1
    return [label or 0 for label in labels]


class PageModel:
    """Log odds of a block by its features, and log potentials between a parent's and a child's label."""

    def __init__(self, pages: list[str]):
        trees = [_Tree(page, labelled=True) for page in pages]
        table = np.concatenate([tree.table() for tree in trees])
        marked = [_labels(tree) for tree in trees]
        labels = np.concatenate(marked).astype(float)
        self.weights = np.zeros(table.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-table @ self.weights))
            self.weights += np.linalg.solve((table.T * (p * (1 - p))) @ table + 0.1 * np.eye(len(self.weights)),
                                            table.T @ (labels - p) - 0.1 * self.weights)
        pairs = np.full((2, 2), 0.1)
        for tree, of in zip(trees, marked, strict=True):
            for node, parent in enumerate(tree.parents[1:], 1):
                pairs[of[parent], of[node]] += 1
        shares = pairs / pairs.sum(axis=1, keepdims=True)
        # Divided by the children's own shares, which the block weights already hold.
        self.pairs = (shares / (pairs.sum(axis=0) / pairs.sum())).tolist()

    def marginals(self, tree: _Tree) -> list[float]:
        """The probability of main text for each block, by sum-product messages up and down."""
        own = 1 / (1 + np.exp(-np.clip(tree.table() @ self.weights, -30, 30)))
        belief = [[1 - p, p] for p in own.tolist()]
        (aa, ab), (ba, bb) = self.pairs
        sent = [(1.0, 1.0)] * len(belief)
        for node in range(len(belief) - 1, 0, -1):
            a, b = belief[node]
            up = (aa * a + ab * b, ba * a + bb * b)
            total = up[0] + up[1]
            sent[node] = up = (up[0] / total, up[1] / total)
            above = belief[tree.parents[node]]
            a, b = above[0] * up[0], above[1] * up[1]
            above[:] = a / (a + b), b / (a + b)
        for node in range(1, len(belief)):
            above, up = belief[tree.parents[node]], sent[node]
            a, b = above[0] / max(up[0], 1e-300), above[1] / max(up[1], 1e-300)
            here = belief[node]
            a, b = here[0] * (aa * a + ba * b), here[1] * (ab * a + bb * b)
            here[:] = a / (a + b), b / (a + b)
        return [b for _, b in belief]

    def text(self, html: str) -> str:
        tree = _Tree(html)
        main = self.marginals(tree)
        blocks = (" ".join("".join(parts).split()) for node, parts in tree.runs if main[node] >= 0.5)
        return "\n".join(block for block in blocks if block)


@functools.lru_cache(maxsize=1)
def page_model() -> PageModel:
    """This worker process's model; training takes milliseconds and gives the same weights everywhere."""
    return PageModel(LABELLED_PAGES)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (code points).

    Blocks of main text are joined by line breaks, white space inside a block becomes one space, and
    character references are decoded.  Null, empty and textless pages give an empty text; broken mark-up
    is read as browsers do in the common cases.  ``pages`` needs page_id, url and html.
    """
    def extract(batches):
        model = page_model()
        for batch in batches:
            texts = [model.text(html.decode("utf-8")) for html in text_rows(batch, "html")]
            yield from batches_of(_PAGE, [{"page_id": batch.column("page_id"), "url": batch.column("url").cast(pa.string()),
                                           "text": texts, "n_chars": list(map(len, texts))}])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
