"""Parse HTML into a tree of text blocks, and align two such trees using simple tree matching."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, which break a line of text, and void elements, which have no end tag.
BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is non-article content, identified by its tag or by a keyword in its class, id or role.
BOILERPLATE_TAGS = set(
    """aside button dialog footer form header iframe menu nav noscript script select style svg template textarea
    title""".split()
)
ADVERT_WORDS = set(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup related share sidebar social
    subscribe""".split()
)

# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

TEXT = "#text"

# Text from more deeply nested elements is merged into their ancestor at this depth.
MAX_DEPTH = 100


@dataclass(slots=True)
class Node:
    """An element with ``children``, or a block of ``text``. Its ``label`` is its tag and first class or id."""

    label: str
    digest: int = 0
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    chars: int = 0
    marks_article: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


class Match(NamedTuple):
    """A pair of aligned nodes, with their ordered child matches and the total alignment weight."""

    weight: int
    node: Node
    slot: Node
    children: tuple[Match, ...]


def parse(html: str) -> Node:
    """Parse HTML into a text tree with boilerplate removed. Malformed markup is handled on a best-effort basis."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def match_trees(node: Node, slot: Node) -> Match:
    """Return the maximum-weight alignment that preserves labels, parents and sibling order (Yang, 1991).

    A ``slot`` with a digest matches only that text, and has a higher weight than a wildcard slot.
    """
    prev_row = [(0, ())] * (len(slot.children) + 1)
    for child in node.children if slot.children else ():
        row = prev_row[:1]
        for diagonal, above, slot_child in zip(prev_row, prev_row[1:], slot.children):
            cell = row[-1] if row[-1][0] > above[0] else above
            if child.label == slot_child.label and slot_child.digest in (
                0,
                child.digest,
            ):
                match = match_trees(child, slot_child)
                if diagonal[0] + match.weight > cell[0]:
                    cell = diagonal[0] + match.weight, (*diagonal[1], match)
            row.append(cell)
        prev_row = row
    weight, children = prev_row[-1]
    return Match(weight + (3 if slot.digest else 1), node, slot, children)


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: Node
    is_furniture: bool = False
    in_article: bool = False
    holds_headline: bool = False
    holds_story: bool = False
    pending: list[str] = field(default_factory=list)
    link_chars: int = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            digest = zlib.crc32(text.encode(errors="replace")) + 1
            self.node.children.append(
                Node(TEXT, digest, [], text, self.link_chars, len(text))
            )
        self.pending, self.link_chars = [], 0


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_OpenElement("", Node("page"))]
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_implied(IMPLIED_END_TAGS.get(tag, ()))
            self._open[-1].end_block()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "body":
            self.handle_endtag("title")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        element = _classify_element(tag, dict(attrs), parent.in_article)
        should_track = is_block or element.is_furniture or tag == parent.tag
        if (
            should_track and len(self._open) < MAX_DEPTH
        ) or tag in self.CDATA_CONTENT_ELEMENTS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._close_to(depth)
        if tag in BLOCK_TAGS:
            self._open[-1].end_block()

    def handle_data(self, data: str) -> None:
        self._open[-1].pending.append(data)
        self._open[-1].link_chars += len(data) * self._in_link

    def parse_marked_section(self, position: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(position, report)

    def finish(self) -> Node:
        self.close()
        self._close_to(1)
        self._open[0].end_block()
        return self._open[0].node

    def _end_implied(self, tags: set[str]) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in tags:
            self._close_to(len(self._open) - 1)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_block()
            node, parent = element.node, self._open[-1]
            has_headline = element.holds_headline or element.tag == "h1"
            has_main_content = (
                element.holds_story
                or element.tag == "main"
                or (node.marks_article and has_headline)
            )
            # Keep boilerplate with main content: some sites wrap the page in a form or a class like "sidebar-layout".
            if not node.children or (element.is_furniture and not has_main_content):
                continue
            node.chars = sum(child.chars for child in node.children)
            if len(node.children) == 1 and node.children[0].label == TEXT:
                text_node = node.children.pop()
                node.text, node.digest, node.link_chars = (
                    text_node.text,
                    text_node.digest,
                    text_node.link_chars,
                )
            parent.end_block()
            parent.node.children.append(node)
            parent.holds_headline |= has_headline
            parent.holds_story |= has_main_content


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> _OpenElement:
    label = tag
    marks_article = tag in ("article", "main")
    boilerplate_markers = {tag} & BOILERPLATE_TAGS
    if attributes:
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            .lower()
            .split()
        )
        filtered_names = " ".join(
            name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
        )
        boilerplate_markers |= set(re.findall("[a-z]+", filtered_names)) & (
            BOILERPLATE_WORDS if tag in BLOCK_TAGS else ADVERT_WORDS
        )
        boilerplate_markers |= {"hidden"} & attributes.keys()
        label = f"{tag}.{re.sub('[0-9]+', '', names[0])[:40]}" if names else tag
        marks_article |= attributes.get("role") == "main"
    # A header inside an article contains its headline, so it is not boilerplate.
    is_boilerplate = bool(
        boilerplate_markers - {"header"} if in_article else boilerplate_markers
    )
    return _OpenElement(
        tag,
        Node(label, marks_article=marks_article),
        is_boilerplate,
        in_article or marks_article,
    )
