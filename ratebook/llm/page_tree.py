"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

# HTML element categories relevant to text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed frame hr input link meta param track".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio canvas iframe noscript object select svg template title video".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to `<p>` and `<head>`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}


@dataclass(slots=True)
class Node:
    """An element or a text block. A block fully wrapped in an inline element inherits that element's attributes."""

    parent: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse_page(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, parents before children. The first node is the root, with parent -1.

    Character references are decoded, and whitespace within a block is collapsed. A single `<br>` counts as
    whitespace and two in a row end the block. Unclosed and unmatched tags are tolerated.
    """
    html = html or ""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
            if (
                tag in _NON_RENDERED_TAGS
                and tag not in unclosed_tags
                and not attributes.endswith("/")
            ):
                if closing_match := _CLOSING_TAG_PATTERNS[tag].search(html, pos):
                    pos = closing_match.end()
                elif tag in _RAW_TEXT_TAGS:
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "#root")]
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._link_chars = [], 0
        self._in_link = self._after_break = False
        self._wrapper_tag = None
        self._wrapper_attributes = ""

    def add_text(self, text: str) -> None:
        if not text.isspace():
            self._after_break = False
            self._link_chars += self._in_link * len(text.strip())
            if self._wrapper_tag is None:
                self._wrapper_attributes = ""
        elif not self._pieces:
            return
        self._pieces.append(_unescape_html(text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if (
                not self._pieces
                and self._wrapper_tag is None
                and attributes
                and tag not in ("img", "source")
            ):
                self._wrapper_tag, self._wrapper_attributes = tag, attributes
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        else:
            self.nodes[self._open[-1]].controls += tag in _CONTROL_TAGS
            if tag not in _NON_RENDERED_TAGS:
                self._start_block(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS or tag == "br":
            self._in_link &= tag != "a"
            if tag == self._wrapper_tag:
                self._wrapper_tag = None
            return
        self.end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(
                        self._open[-1],
                        TEXT_TAG,
                        self._wrapper_attributes,
                        text,
                        link_chars,
                    )
                )
            # Reset the link state so an unclosed `<a>` does not turn the rest of the page into link text.
            self._pieces, self._link_chars, self._in_link = [], 0, False
        self._wrapper_tag, self._wrapper_attributes = None, ""

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            (current_tag := self.nodes[self._open[-1]].tag) == "p"
            or current_tag in tags_to_close
            or current_tag == "head"
        ):
            self._close()
        if tag not in _VOID_TAGS:
            self.nodes.append(Node(self._open[-1], tag, attributes))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
