"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text at its block-level tags. A classifier looks at
each block alone: what its nearest telling ancestor says (an article, a menu, an
element of class ``cookie-notice``...), how much of it is links, how long it is.
Its two costs, of calling the block content or boilerplate, are the block's
capacities to the two terminals of a flow network. Neighbouring blocks are tied
by edges, more strongly the closer they are in the document tree, so a short
line between two paragraphs follows them. The minimum cut is the labelling with
the lowest total cost.

Names are weaker cues than tags: a wrapper of class ``has-sidebar`` may hold the
whole page. So an ``article`` or ``main`` begins content again inside an element
that only its class or id marks as boilerplate, whatever its own names say. An
article in such a part of another article is a comment or a teaser, and stays out.

Defined results: a null or empty page, and one without text, gives an empty
string; unclosed and stray tags are tolerated; repeated rows are extracted each;
an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm.tables import add_columns, read_table

# Tags that begin a new block of text.
BLOCK_TAGS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot
th thead tr ul""".split())
# Tags whose text is never read.
SILENT_TAGS = set("""audio button canvas annotation annotation-xml datalist head iframe noscript object option script select style svg template
textarea title video""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open element of the same kind.
SIBLING_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav", "search"}
# Words in classes, ids and roles that tell what an element is for.
CONTENT_WORDS = set("article articlebody content entry main post story".split())
BOILERPLATE_WORDS = set("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright discussion disqus footer form gdpr header legal login masthead
menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion
recommended related replies responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget""".split())

# What readers wrote. It follows the article, often as articles of its own.
COMMENT_WORDS = set("comment comments discussion disqus replies responses".split())
# Tags of running text: inside an article, only a whole class name tells that they are something else.
TEXT_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 li p pre td th".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: Element | None
    depth: int
    cue: int  # 1 inside content, -1 inside boilerplate, 0 unknown
    silent: bool
    closed: bool = False  # no article or main begins content in here
    in_article: bool = False


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class BlockParser(HTMLParser):
    """Collects a page's text blocks with the elements that hold them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = Element("", None, 0, 0, False)
        self.links = 0
        self.articles = 0  # that have begun so far
        self.blocks = [Block(self.top)]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._close({"p"} | SIBLING_TAGS.get(tag, set()), BLOCK_TAGS - {"p"} - SIBLING_TAGS.get(tag, set()))
        if tag == "br":
            self.blocks[-1].pieces.append(" ")
        if tag not in VOID_TAGS:
            cue, closed = self._cue(tag, dict(attrs))
            self.top = Element(tag, self.top, self.top.depth + 1, cue, self.top.silent or tag in SILENT_TAGS, closed,
                               self.top.in_article or tag == "article")
            self.links += tag == "a"
            self.articles += tag == "article"
        if tag in BLOCK_TAGS:
            self.blocks.append(Block(self.top))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close({tag}, BLOCK_TAGS - {tag} if tag not in BLOCK_TAGS else set())

    def handle_data(self, data):
        if not self.top.silent:
            self.blocks[-1].pieces.append(data)
            if self.links:
                self.blocks[-1].linked += len("".join(data.split()))

    def _close(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost open element of one of ``tags``, looking no further than ``stop``."""
        element = self.top
        while element.parent and element.tag not in tags:
            if element.tag in stop:
                return
            element = element.parent
        if element.parent:
            inner = self.top
            while inner is not element.parent:
                self.links -= inner.tag == "a"
                inner = inner.parent
            self.top = element.parent
            if element.tag in BLOCK_TAGS:
                self.blocks.append(Block(self.top))

    def _cue(self, tag: str, attrs: dict[str, str | None]) -> tuple[int, bool]:
        """The ``cue`` and ``closed`` of a new element."""
        above = self.top
        if tag in ("html", "body"):  # their classes describe the whole layout
            return 0, False
        names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role", "itemprop"))
        words = set(names.lower().split())
        if not (above.in_article and tag in TEXT_TAGS):
            words |= {w.lower() for w in _NAME_PART.findall(names)}
        if tag == "header" and above.cue > 0 and not words & BOILERPLATE_WORDS:
            return above.cue, above.closed  # an article's own heading
        role = set((attrs.get("role") or "").lower().split())
        if tag in BOILERPLATE_TAGS or "hidden" in attrs or role & BOILERPLATE_WORDS:
            return -1, True
        if self.articles and words & COMMENT_WORDS:
            return -1, True
        if tag in CONTENT_TAGS:
            return (-1, True) if above.closed else (1, False)
        if words & BOILERPLATE_WORDS:
            return -1, above.closed or above.in_article
        if above.cue >= 0 and words & CONTENT_WORDS:
            return 1, above.closed
        return above.cue, above.closed


def content_evidence(block: Block, text: str) -> float:
    """Log-odds that a block is content, judged alone."""
    words = text.count(" ") + 1
    density = block.linked / max(1, len(text) - words + 1)
    prose = math.tanh((words - 12) / 10) + (0.5 if text[-1] in ".!?…:;\"'”»" else 0.0)
    return 6.0 * block.element.cue + prose - 2.5 * density


def tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side.

    ``evidence`` is each node's cost of leaving that side minus its cost of
    staying; ``edges`` cost their weight when their ends are parted. Maximum flow
    by shortest augmenting levels.
    """
    n = len(evidence)
    source, sink = n, n + 1
    to, room, out = [], [], [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)

    for i, e in enumerate(evidence):
        connect(source, i, e, 0.0) if e > 0 else connect(i, sink, -e, 0.0)
    for a, b, w in edges:
        connect(a, b, w, w)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        at, path = [0] * (n + 2), []
        while True:
            a = to[path[-1]] if path else source
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[:next(k for k, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while at[a] < len(out[a]):
                e = out[a][at[a]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[a] + 1:
                    path.append(e)
                    break
                at[a] += 1
            else:
                if not path:
                    break
                at[to[path.pop() ^ 1]] += 1


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, joined by single spaces."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, t) for b in parser.blocks if (t := b.text)]
    edges, last_inside = [], {}
    for i, (b, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 1.0 / (1 + tree_distance(blocks[i - 1][0].element, b.element))))
        parent = id(b.element.parent)
        if parent in last_inside and last_inside[parent] < i - 1:
            edges.append((last_inside[parent], i, 0.3))
        last_inside[parent] = i
    kept = minimum_cut([content_evidence(b, t) for b, t in blocks], edges)
    return " ".join(t for (_, t), k in zip(blocks, kept) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    return add_columns(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), ["html"],
                       {"text": "string", "n_chars": "long"},
                       lambda: lambda htmls: ((t, len(t)) for t in map(main_text, htmls))).drop("html")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``folder``."""
    return extract_main_text(read_table(spark, folder, "pages"))
