"""Web pages as trees of containers and text blocks, and the alignment of two trees."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table figure details dialog fieldset".split()
)
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre address figcaption caption summary hr legend center".split()
)
#: Elements whose contents are never part of a page's text.
UNSEEN = frozenset(
    "script style title template noscript textarea select button iframe object svg canvas audio video datalist".split()
)
SPACING = frozenset(("br", "td", "th", "img", "option", "wbr"))

#: Elements, and words in an element's class, id or role, that mark what surrounds a text.
SURROUNDING_TAGS = frozenset("nav footer aside form dialog".split())
#: Not so after "no-", "has-" and the like, which describe a page's layout.
SURROUNDING_WORDS = re.compile(
    r"(?i)(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(?<!without-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|sidebar|side-bar|rail|menu|nav|navbar|navigation|breadcrumbs?|footer|site-header|masthead|"
    r"comments?|disqus|replies|respond|related(?!-work)|recommend\w*|share|sharing|social|newsletter|subscribe|signup|"
    r"login|search|widget|toolbar|pagination|pager|complementary|contentinfo|skip-link)(?![a-z])"
)

#: Containers nested deeper than this that only group others are read as part of the
#: one around them; those that may surround the text are told apart for longer.
DEEPEST = 150
DEEPEST_MARKED = 400


@dataclass
class Container:
    """An element that groups others: blocks of text and containers, in page order.

    ``within`` tells whether it lies in an article or main element,
    ``encloses`` whether one lies in it.  ``prose`` counts the letters of its
    paragraphs, inner ones included.
    """

    tag: str
    marks: str = ""
    within: bool = False
    items: list[Container | str] = field(default_factory=list)
    encloses: bool = False
    prose: int = 0
    surrounds: bool = False

    @property
    def is_marked(self) -> bool:
        """Whether tag or marks are those of what is around a text; a header inside an article belongs to it."""
        if self.tag in ("html", "body", "main") or (self.tag == "article" and not self.within):
            return False
        if self.tag in SURROUNDING_TAGS or (self.tag == "header" and not self.within):
            return True
        return bool(SURROUNDING_WORDS.search(self.marks))


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Container("html")]
        self.marked: list[Container] = []
        self.in_paragraph = False
        self.words: list[str] = []
        self.unseen: list[str] = []
        self.too_deep: list[tuple[str, int]] = []

    def end_block(self) -> None:
        block = " ".join("".join(self.words).split())
        self.words.clear()
        if block:
            self.open[-1].items.append(block)
            self.open[-1].prose += self.in_paragraph * len(block)
        self.in_paragraph = False

    def close_containers(self, depth: int) -> None:
        """Close all containers from this depth on, and tell the outer ones what they hold."""
        while len(self.open) > depth:
            inner = self.open.pop()
            self.open[-1].prose += inner.prose
            self.open[-1].encloses |= inner.encloses or inner.tag in ("main", "article")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
        elif tag in UNSEEN:
            self.unseen.append(tag)
        elif tag in ("html", "body"):
            self.end_block()
        elif tag in CONTAINERS:
            self.end_block()
            marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            around = self.open[-1]
            inner = Container(tag, marks, around.within or around.tag in ("main", "article"))
            marked = inner.is_marked
            if len(self.open) >= (DEEPEST_MARKED if marked else DEEPEST):
                self.too_deep.append((tag, len(self.open)))
                return
            if marked:
                self.marked.append(inner)
            around.items.append(inner)
            self.open.append(inner)
        elif tag in BLOCKS:
            self.end_block()
            self.in_paragraph = tag == "p"
        elif tag in SPACING:
            self.words.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACING or tag in BLOCKS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag in CONTAINERS:
            self.end_block()
            if (tag, len(self.open)) in self.too_deep:  # opened inside of the innermost container
                self.too_deep.remove((tag, len(self.open)))
                return
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    self.close_containers(depth)
                    break
        elif tag in BLOCKS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.words.append(data)


def read_page(html: str) -> Container:
    """The tree of a page; broken markup never fails, and unclosed elements end with their parent.

    A container with the marks of a menu or the like surrounds the text, unless
    the article is in it or, on a page without one, most of the paragraphs are.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    reader.close_containers(1)
    page = reader.open[0]
    for container in reader.marked:
        holds_text = container.encloses or (not page.encloses and 2 * container.prose > page.prose)
        container.surrounds = not holds_text
    return page


def outline(node: Container) -> list:
    """What alignment needs of a page: ``[label, [[block hash, length], ...], [inner outlines]]``.

    What surrounds the text keeps its label only.
    """
    if node.surrounds:
        return [f"-{node.tag}.{node.marks}", [], []]
    blocks = [[zlib.crc32(b.encode("utf-8", "replace")), len(b)] for b in node.items if isinstance(b, str)]
    inner = [outline(c) for c in node.items if isinstance(c, Container)]
    return [f"{node.tag}.{node.marks}", blocks, inner]


def containers(node: list) -> list[list]:
    """All outlines of a tree, the outer one before the inner ones."""
    found = [node]
    for inner in node[2]:
        found += containers(inner)
    return found


def align(one: list, two: list) -> list[tuple[int, int]]:
    """Simple tree matching: the largest set of matching containers of two outlines.

    Containers match if their labels and those around them do, in the same
    order.  Returns pairs of positions in ``containers``.
    """

    def size(node: list) -> int:
        return 1 + sum(map(size, node[2]))

    def match(a: list, b: list, at_a: int, at_b: int) -> list[tuple[int, int]]:
        if a[0] != b[0]:
            return []
        left, right = [], []
        for nodes, places, at in ((a[2], left, at_a + 1), (b[2], right, at_b + 1)):
            for node in nodes:
                places.append((node, at))
                at += size(node)
        best: list[list[tuple[int, int]]] = [[] for _ in range(len(right) + 1)]
        for node, place in left:
            row = [best[0]]
            for k, (other, other_place) in enumerate(right):
                both = match(node, other, place, other_place) if node[0] == other[0] else []
                row.append(max(best[k + 1], row[k], best[k] + both if both else [], key=len))
            best = row
        return [(at_a, at_b), *best[-1]]

    return match(one, two, 0, 0)
