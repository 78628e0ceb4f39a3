"""Main text of web pages by tree scoring.

Every text block passes points for its length and its commas to its parent
and, halved, to its grandparent.  A container's points shrink by the share of
its text that stands in links.  The best container is kept together with
siblings that score alike; menus, notices, adverts, forms and reader comments
are dropped wherever they stand.  An element that only its class, id or role
marks as such stays if it holds the page's main article, or if hardly any prose
stands outside such elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from railyard.llm.tables import annotate, read_table

# A quote delimits a value only right after the equals sign; elsewhere it is a character like any other.
_VALUE = r"\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*)"
_ATTRIBUTES = rf"(?:[^>=]|={_VALUE})*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe|math)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(rf"([^\s=>/]+)(?:\s*=({_VALUE}))?")
#: Attributes that may tell what an element is for.
HINTING = frozenset({"class", "id", "role", "aria-label"})

#: Elements that never hold main text.
DROPPED = frozenset("nav aside footer form button select option dialog menu head object embed canvas audio video".split())
#: Words in class, id or role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookie|cookies|consent|gdpr|"
    r"notice|popup|modal|newsletter|subscribe|subscription|signup|login|menu|nav|navbar|navigation|breadcrumb|breadcrumbs|pagination|pager|"
    r"sidebar|widget|widgets|footer|masthead|toolbar|share|sharing|social|related|recommended|recommendations|popular|trending|"
    r"comment|comments|respond|disqus|replies|discussion|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Furniture that often holds more prose than the main text.
OTHER_PROSE = re.compile(r"(?:^|[\s_-])(?:comments?|respond|disqus|replies|discussion|related|recommended|recommendations|popular|trending|cookies?|consent|gdpr)(?:$|[\s_-])", re.IGNORECASE)
#: Class names that tell what a page has beside the element, not what the element is.
_BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without)[_-]\S+", re.IGNORECASE)
_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption header footer hr address details summary center fieldset".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of the given names, as end tags are optional there.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Elements whose text is prose, however short.
PROSE = frozenset("p pre blockquote".split())
#: Elements that hold a page's main text where a page has them.
ARTICLES = frozenset({"article", "main"})
#: An element that looks like furniture stays if the prose outside such elements weighs less than this share of its own:
#: the first share holds if it has the page's only article, the second if not.
SPARED_BELOW = (0.5, 0.05)
#: Elements that hand their points to the element around them.
PARTS = PROSE | frozenset("h1 h2 h3 h4 h5 h6 li td".split())


@dataclass
class Node:
    """An element; the text blocks below it have the numbers from `first` up to `last`.

    `hinted` elements look like furniture by their hints.  `weight` is the prose
    below an element, where prose that is likely not main text counts a tenth, and
    `plain` the part of it that is in no hinted element further down.  `articles`
    counts the articles in it that are neither comments nor teasers.
    """

    name: str
    parent: Node | None
    dropped: bool = False
    hinted: bool = False
    other: bool = False
    weight: float = 0.0
    plain: float = 0.0
    articles: int = 0
    first: int = 0
    last: int = 0
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    prose: int = 0
    children: list[Node] = field(default_factory=list)

    def score(self) -> float:
        """Points discounted by the share of the text that is links."""
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


class Page:
    """Blocks and elements of one page."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self._raw: list[tuple[Node, list[tuple[str, Node, bool]]]] = []
        self._parts: list[tuple[str, Node, bool]] = []
        self._links = 0
        self.root = self._at = Node("#root", None)
        end = 0
        for match in _TOKEN.finditer(html):
            self._text(html[end : match.start()])
            end = match.end()
            if match["name"]:
                self._tag(match["name"].lower(), match["close"] == "/", match["attributes"])
        self._text(html[end:])
        self._flush()
        while self._at.parent:
            self._leave()
        self.root.last = len(self._raw)
        self._drop_furniture()
        self._give_points()

    def _text(self, raw: str) -> None:
        if raw and not self._at.dropped:
            self._parts.append((unescape(raw) if "&" in raw else raw, self._at, self._links > 0))

    def _flush(self) -> None:
        """End the current block."""
        parts, self._parts = self._parts, []
        if not any(text and not text.isspace() for text, _, _ in parts):
            return
        node = self._at
        while node.parent and node.name not in BLOCKS:
            node = node.parent
        self._raw.append((node, parts))

    @staticmethod
    def _measure(parts: list[tuple[str, Node, bool]]) -> tuple[str, int, float]:
        """Text of the parts that are not dropped, how much of it is links, and its points."""
        parts = [part for part in parts if not part[1].dropped]
        text = " ".join("".join([own for own, _, _ in parts]).split())
        return text, min(sum(len(own) for own, _, link in parts if link), len(text)), 1 + text.count(",") + min(len(text) / 100, 30)

    @staticmethod
    def _below(top: Node, past_hints: bool = True) -> Iterator[Node]:
        """The element and all below it in page order; without `past_hints`, none below a hinted one."""
        stack = [top]
        while stack:
            node = stack.pop()
            yield node
            if past_hints or node is top or not node.hinted:
                stack += reversed(node.children)

    def _drop_furniture(self) -> None:
        """Drop hinted elements, except those around the main text."""
        nodes = list(self._below(self.root))
        if not any(node.hinted for node in nodes):
            return
        for node, parts in self._raw:
            text, linked, points = self._measure(parts)
            if text and (node.name in PROSE or len(text) >= 80):
                weight = points * (1 - linked / len(text)) * (0.1 if node.other else 1)
                node.weight += weight
                node.plain += weight
        for node in reversed(nodes):
            if node.name in ARTICLES and node.weight > 0 and not node.other:
                node.articles = 1  # however many are within it
            if node.parent:
                node.parent.weight += node.weight
                node.parent.plain += 0.0 if node.hinted else node.plain
                node.parent.articles += node.articles
        around: Node | None = self.root
        while around:
            near = list(self._below(around, past_hints=False))[1:]
            hinted = [node for node in near if node.hinted]
            best = max(hinted, key=lambda node: node.weight, default=None)
            if best and around.plain > 0:
                has_article = any(node.name in ARTICLES and node.plain > 0 for node in [around, *near])
                share = SPARED_BELOW[has_article or best.articles != 1]
                best = best if around.plain < share * best.weight else None
            elif best and best.weight == 0:
                best = None
            for node in hinted:
                node.dropped |= node is not best
            around = best
        for node in nodes:
            node.dropped |= node.parent is not None and node.parent.dropped

    def _give_points(self) -> None:
        """Hand each block's points to the elements around it; a block without text is one that was dropped."""
        for node, parts in self._raw:
            text, linked, points = self._measure(parts)
            self.blocks.append(text)
            if not text:
                continue
            receiver = node.parent if node.parent and node.name in PARTS else node
            receiver.points += points
            if receiver.parent:
                receiver.parent.points += points / 2
            node.prose += len(text) if node.name in PARTS else 0
            node.chars += len(text)
            node.linked += linked
        for node in reversed(list(self._below(self.root))):
            if node.parent:
                node.parent.prose += node.prose
                node.parent.chars += node.chars
                node.parent.linked += node.linked

    def _leave(self) -> None:
        self._at.last = len(self._raw)
        self._links -= self._at.name == "a"
        self._at = self._at.parent

    def _close(self, names: set[str], within: frozenset[str]) -> None:
        """End the nearest open element of these names, unless one of `within` stands between."""
        node = self._at
        while node.parent and node.name not in names:
            if node.name in within:
                return
            node = node.parent
        if node.parent:
            while self._at is not node:
                self._leave()
            self._leave()

    def _tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "br":
            self._text(" ")
            return
        if name in BLOCKS or name in DROPPED:
            self._flush()
        if closing:
            self._close({name}, frozenset() if name in BLOCKS else BLOCKS)
            return
        if name in BLOCKS:  # a paragraph ends where the next block begins
            self._close({"p"}, BLOCKS - {"p"})
        if name in _ENDS:
            self._close(_ENDS[name], frozenset({"ul", "ol", "dl", "table"}))
        if name in VOID:
            return
        hinted, other = self._furniture(name, attributes)
        node = Node(name, self._at, self._at.dropped or name in DROPPED, hinted, other or self._at.other, first=len(self._raw))
        self._at.children.append(node)
        self._at = node
        self._links += name == "a"

    def _furniture(self, name: str, attributes: str) -> tuple[bool, bool]:
        """Whether an element looks like furniture by its hints, and whether like furniture with prose of its own."""
        if name in {"html", "body", "main", "article"}:
            return False, False
        found = _ATTRIBUTE.findall(attributes) if attributes else []
        hints = [_BESIDE.sub("", value.strip().strip("\"'")) for key, value in found if key.lower() in HINTING]
        if any(map(FURNITURE.search, hints)):
            return True, any(map(OTHER_PROSE.search, hints))
        if name != "header" and not any(map(_HEADER.search, hints)):
            return False, False
        return self._within(self._at) is None, False  # a page's header is furniture, an article's holds its heading

    @staticmethod
    def _within(node: Node) -> Node | None:
        """The nearest article around a node or the node itself, else the page's main element, else None."""
        found = None
        while node:
            if node.name == "article":
                return node
            found = node if node.name == "main" else found
            node = node.parent
        return found

    def main_text(self) -> str:
        """Blocks of the best container and of siblings that are as good, in page order, one per line."""
        best = self.root
        for node in self._below(self.root):
            if node.name == "article" and node.chars:
                node.points *= 2
            if node.score() > best.score():
                best = node
        article = self._within(best)
        best = article or best
        if best.parent is None:
            return self._join(self.blocks)
        kept = []
        for node in best.parent.children:
            alike = node.score() >= max(5.0, best.score() * 0.2) and node.linked < 0.5 * node.chars
            part = node.name == best.name == "section" and node.linked < 0.5 * node.chars
            prose = node.name == "p" and node.chars > 80 and node.linked < 0.25 * node.chars
            heading = node.name in {"h1", "header"} and node.last <= best.first and node.linked < 0.5 * node.chars
            if node is best or alike or part or prose or heading or (article is None and self._is_prose(node)):
                kept.append(node)
        at = best.parent
        while article is None and at.parent:  # without an article, the text may go on beside the elements around the best one
            beside = [node for node in at.parent.children if node is not at and self._is_prose(node)]
            kept = [node for node in beside if node.last <= at.first] + kept + [node for node in beside if node.first >= at.last]
            at = at.parent
        return self._join(block for node in kept for block in self.blocks[node.first : node.last])

    @staticmethod
    def _is_prose(node: Node) -> bool:
        """Whether an element's text is mostly paragraphs, headings and the like, with few links."""
        return node.prose > 0.5 * node.chars and node.linked < 0.25 * node.chars

    @staticmethod
    def _join(blocks: Iterable[str]) -> str:
        return "\n".join(filter(None, blocks))


def extract_text(html: str | None) -> str:
    """Main text of a page; empty for a missing page and for one without text."""
    return Page(html).main_text() if html else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of `html`, and `n_chars`, its length in code points.

    A missing page has an empty text.  Columns of the same names give way.
    """

    def start():
        return lambda pages: [(text := extract_text(html), len(text)) for html in pages]

    return annotate(pages, "html", "text string, n_chars long", start)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the `pages` table."""
    return extract_pages(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
