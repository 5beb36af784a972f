"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes its blocks of text.  What a block looks like and where it stands
gives its cost of being content or boilerplate: the capacities to the two
terminals.  Blocks that follow each other, and blocks of one parent, are joined by
edges that cost something to cut.  The cheapest cut labels all blocks at once."""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.linear import fit_logistic
from creatorlens.session import ship_package

#: Tags that end the block before them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags whose content is never text of the page.
_SILENT_TAGS = frozenset("script style noscript template svg math iframe object canvas audio video select textarea button "
                         "title head".split())
#: What can stand in a head; other tags end one that isn't closed.
_HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Silent tags in which no paragraphs, lists or sections can stand: these end one that isn't closed.
_NARROW_TAGS = frozenset("svg math select button title textarea".split())
_CONTENT_TAGS = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset(("nav", "aside", "footer", "menu", "dialog", "search"))
#: Words in class, id and role that mark boilerplate or content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

#: Kinds of elements.  A wrapper looks like boilerplate but may as well hold the whole page, as forms and layout classes do;
#: a mixed one is a content tag with a boilerplate word, such as a comment or an article of a page with a sidebar.
PLAIN, CONTENT, MIXED, HEADER, WRAPPER, BOILERPLATE = range(6)
#: In the search for the main content, text counts so many times less for each boilerplate element around it, and for
#: standing in a wrapper without any content mark.
BURIED, UNNAMED = 4.0, 20.0

#: Capacities: what a mark in the page is worth against the classifier, whose vote is bounded.  Vote and edges together
#: outweigh each of them, so a long paragraph amid the article stays in spite of its class, and a list of links in it goes.
CONTENT_MARK, BOILERPLATE_MARK, OUTSIDE_MARK, VOTE = 2.5, 4.5, 2.0, 3.0
#: What it costs to cut between neighbours in the text and between blocks of one parent.
NEAR_EDGE, PARENT_EDGE = 0.5, 0.5
#: Blocks from which the classifier starts, so that it can judge tables of few or unmarked pages: text, share of it in
#: links, tag and whether it is content.
_TYPICAL = (("The council met on Monday, and after a long debate it agreed to repair the old bridge. " * 4, 0, "p", True),
            ("The council met on Monday, and after a long debate it agreed to repair the old bridge.", 0, "p", True),
            ("Council agrees to repair the old bridge", 0, "h1", True), ("Home", 1, "li", False), ("About this site", 1, "li", False),
            ("Read more news", 1, "div", False), ("Log in", 0, "div", False), ("© The Council. All rights reserved.", 0, "div", False))
#: Pages, the first by a hash of their content, on which the classifier is fitted.
FIT_PAGES = 2000


class _Blocks(HTMLParser):
    """Text blocks: [text pieces, characters in links, element number, tag]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", 0)]  # tag, number
        self.elements = [(0, PLAIN)]  # parent number, kind
        self.silent, self.inline = [], Counter()  # open tags from the silent one on; open tags in lines of text
        self.blocks, self.links, self.fresh = [], 0, True

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if not self._ends_silence(tag):
                if tag not in _VOID_TAGS:
                    self.silent.append(tag)
                return
            self._speak()
        if tag not in _BLOCK_TAGS and tag not in _SILENT_TAGS and tag not in _VOID_TAGS:
            self.inline[tag] += 1
        if tag in _SILENT_TAGS:
            self.silent.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "body":
            self.fresh = True
        elif tag in _BLOCK_TAGS:
            self.fresh = True
            if self.stack[-1][0] == "p" or tag == "li" == self.stack[-1][0]:
                self.stack.pop()
            if tag not in _VOID_TAGS:
                self.elements.append((self.stack[-1][1], _kind(tag, attrs)))
                self.stack.append((tag, len(self.elements) - 1))

    def _ends_silence(self, tag) -> bool:
        """Whether a start tag shows that the silent tag before it was never closed."""
        first = self.silent[0]
        if first == "head":
            return tag == "body" or len(self.silent) == 1 and tag not in _HEAD_TAGS
        if first in _NARROW_TAGS:
            return tag in _BLOCK_TAGS and tag != "div" and tag not in _VOID_TAGS and "foreignobject" not in self.silent
        return tag in _CONTENT_TAGS and "template" not in self.silent

    def _speak(self):
        inner = [tag for tag in self.silent if tag in _BLOCK_TAGS]
        self.silent.clear()
        for tag in inner:
            self.handle_starttag(tag, [])

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
                return
            if tag != "body" and not self.inline[tag] and all(tag != open_tag for open_tag, _ in self.stack):
                return
            self.silent.clear()  # the parent closes
        self.inline[tag] -= self.inline[tag] > 0
        if tag == "a":
            self.links = 0
        elif tag in _BLOCK_TAGS:
            self.fresh = True
            if any(tag == open_tag for open_tag, _ in self.stack):
                while self.stack.pop()[0] != tag:
                    pass

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if self.silent:
            return
        if self.fresh:
            if not data.strip():
                return
            tag, number = self.stack[-1]
            self.blocks.append([[], 0, number, tag])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += self.links * len(data.strip())


def _kind(tag: str, attrs) -> int:
    """What an element's tag and names say about it, whatever it stands in."""
    words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.findall("[a-z]+", v.lower())}
    if tag in _CONTENT_TAGS:
        return MIXED if words & _BOILERPLATE_WORDS else CONTENT
    if tag in _BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return WRAPPER
    if tag == "header":
        return HEADER
    return CONTENT if words & _CONTENT_WORDS else PLAIN


def _wrappers(elements: list[tuple[int, int]], prose: list[int]) -> set[int]:
    """Elements that look like boilerplate but hold the main content.

    ``prose[i]`` is the text outside links that stands directly in element i.  It
    counts for the nearest element with a mark.  The main content is the mark with most
    text, where each boilerplate element around it speaks against it."""
    nearest, depth, total = [0], [0], [0] * len(elements)
    for i, (parent, kind) in enumerate(elements[1:], 1):
        bad = kind in (BOILERPLATE, WRAPPER) or kind == HEADER and elements[nearest[parent]][1] not in (CONTENT, MIXED)
        own = bad or kind == CONTENT or kind == MIXED and not depth[parent]
        nearest.append(i if own else nearest[parent])
        depth.append(depth[parent] + bad)
    for i, size in enumerate(prose):
        total[nearest[i]] += size
    worth = {BOILERPLATE: 0.0, HEADER: 0.0, WRAPPER: BURIED / UNNAMED}
    rank = [size * worth.get(kind, 1.0) / BURIED**deep for size, (_, kind), deep in zip(total, elements, depth)]
    best, found = max(rank), set()
    for i, (_, kind) in enumerate(elements):
        if depth[i] and rank[i] and (rank[i] == best or kind == CONTENT and 2 * rank[i] >= best):
            while i:
                found.add(i)
                i = elements[i][0]
    return found


def _marks(elements: list[tuple[int, int]], wrappers: set[int]) -> list[int]:
    """1 for elements in marked content, -1 in boilerplate, else 0."""
    marks = [0]
    for i, (parent, kind) in enumerate(elements[1:], 1):
        above = marks[parent]
        if kind in (CONTENT, MIXED):
            marks.append(1 if above >= 0 else -1)
        elif kind == PLAIN or i in wrappers or kind == HEADER and above == 1:
            marks.append(above)
        else:
            marks.append(-1)
    return marks


def page_blocks(html: str) -> list[dict]:
    """The text blocks of a page."""
    parser = _Blocks()
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:  # a malformed declaration: read it as text
        parser = _Blocks()
        parser.feed(html.replace("<![", "&lt;!["))
        parser.close()
    blocks, prose = [], [0] * len(parser.elements)
    for pieces, links, number, tag in parser.blocks:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append({"text": text, "links": links, "element": number, "parent": parser.elements[number][0], "tag": tag})
            prose[number] += max(len(text) - links, 0)
    marks = _marks(parser.elements, _wrappers(parser.elements, prose))
    return [block | {"mark": marks[block["element"]]} for block in blocks]


def features(block: dict) -> list[float]:
    """How a block looks, without where it stands."""
    text = block["text"]
    words = text.count(" ") + 1
    return [min(np.log(words), 6) / 3, min(block["links"] / len(text), 1), min(sum(map(text.count, ".,;:!?")) / words, 1),
            float(text[-1] in ".!?:\"”»"), float(block["tag"][:1] == "h" and block["tag"][1:].isdigit()),
            float("©" in text)]


def minimum_cut(content: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the content terminal in the cheapest cut.

    ``content[i]`` is how much node i prefers content (negative: boilerplate);
    cutting an edge (i, j, weight) costs its weight."""
    n = len(content)
    source, sink = n, n + 1
    heads, room, out = [], [], [[] for _ in range(n + 2)]

    def join(a, b, there, back):
        out[a].append(len(heads)), heads.append(b), room.append(there)
        out[b].append(len(heads)), heads.append(a), room.append(back)

    for i, c in enumerate(content):
        join(source, i, c, 0.0) if c > 0 else join(i, sink, -c, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            at = queue.popleft()
            for e in out[at]:
                if room[e] > 1e-12 and level[heads[e]] < 0:
                    level[heads[e]] = level[at] + 1
                    queue.append(heads[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-12 and level[heads[e]] == level[at] + 1:
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                at = heads[path.pop() ^ 1]
                tried[at] += 1
                continue
            path.append(e)
            at = heads[e]


def main_text(html: str, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by blank lines."""
    blocks = page_blocks(html)
    content, edges, last = [], [], {}
    # Marked content says little about the rest of a page when it holds little of its text.
    prose = {mark: sum(max(len(b["text"]) - b["links"], 0) for b in blocks if b["mark"] == mark) for mark in (0, 1)}
    outside = OUTSIDE_MARK * prose[1] / max(prose[0] + prose[1], 1)
    for i, block in enumerate(blocks):
        # Short text without links, such as an item of a list, speaks only half as much against itself.
        least = -VOTE * (1 + min(block["links"] / len(block["text"]), 1)) / 2
        vote = float(np.clip(np.dot(features(block), weights[:-1]) + weights[-1], least, VOTE))
        mark = block["mark"]
        content.append(vote + (CONTENT_MARK if mark > 0 else -BOILERPLATE_MARK if mark < 0 else -outside))
        if i:
            edges.append((i - 1, i, NEAR_EDGE))
        if block["parent"] in last:
            edges.append((last[block["parent"]], i, PARENT_EDGE))
        last[block["parent"]] = i
    if not blocks:
        return ""
    return "\n\n".join(b["text"] for b, keep in zip(blocks, minimum_cut(content, edges)) if keep)


def fit_block_classifier(pages: DataFrame, html_col: str = "html") -> np.ndarray:
    """Weights that tell content from boilerplate by looks alone, learnt from typical
    blocks and from the marked parts of up to ``FIT_PAGES`` pages."""
    sample = pages.where(F.col(html_col).isNotNull()).select(html_col).orderBy(F.xxhash64(html_col)).limit(FIT_PAGES).collect()
    return fit_blocks([html for html, in sample])


def fit_blocks(pages: list[str]) -> np.ndarray:
    rows = [features({"text": text.strip(), "links": links * len(text), "tag": tag}) for text, links, tag, _ in _TYPICAL]
    labels = [kind for *_, kind in _TYPICAL]
    for html in pages:
        for block in page_blocks(html):
            if block["mark"]:
                rows.append(features(block))
                labels.append(block["mark"] > 0)
    table = np.array(rows, float)
    at, column = np.indices(table.shape)
    return fit_logistic(at.ravel(), column.ravel(), table.ravel(), np.array(labels, float), table.shape[1])


def _extract(weights: np.ndarray):
    def run(batches):
        for batch in batches:
            texts = [main_text(html, weights) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])
    return run


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's id, url and main text: "" for null and empty pages and those
    without content.  One row comes out for each that goes in; other columns are
    ignored.  White space inside a block becomes one space."""
    ship_package(pages.sparkSession)
    weights = fit_block_classifier(pages, html_col)
    kinds = dict(pages.dtypes)
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        _extract(weights), f"id {kinds[id_col]}, url {kinds[url_col]}, text string").toDF(id_col, url_col, "text")
