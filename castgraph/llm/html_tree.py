"""A lenient HTML parser that extracts block elements and their text, and hashes each subtree."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Elements that start a new line of text, plus a few others whose content must be kept separate.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_ITEM_CONTAINER_TAGS = ("dl", "ol", "table", "ul")
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Every alternative can match up to the end of the page, so no input is scanned more than twice.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_QUOTED_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\W+true", re.I
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's lines from ``start`` to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    stop: int = 0
    digest: int = 0
    has_own_lines: bool = False
    links: int = 0
    link_chars: int = 0
    parts: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all the text of ``other``."""
        return self.start <= other.start and other.stop <= self.stop


class Page:
    """A parsed page: its ``lines`` of visible text and non-empty ``elements``, in document order.

    A line is the text between two block boundaries or line breaks, with character references
    decoded and whitespace collapsed to single spaces. The first element is the page root. An
    element's ``digest`` covers its tag, lines and children, but not its attributes.
    """

    def __init__(self, source: str) -> None:
        self.lines: list[str] = []
        self._current = Element("", "", None, 0)
        self.elements = [self._current]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link = False
        self._skipped_tag = ""
        self._skipped = Counter[str]()

        tokens = _MARKUP_PATTERN.split(source.removeprefix("\ufeff"))
        self._text.append(tokens[0])
        for closing_slash, tag, attributes, text in zip(
            *(tokens[group::5] for group in range(2, 6))
        ):
            if tag and closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._skipped_tag:
                self._text.append(text)
                if self._in_link:
                    self._current.link_chars += len(text.strip())
        while self._current:
            self._close()
        self.elements[1:] = [
            element for element in self.elements[1:] if element.start < element.stop
        ]

    def _start_tag(self, tag: str, attributes: str) -> None:
        if _ends(tag, self._skipped_tag) and not any(
            self._skipped[container] for container in _ITEM_CONTAINER_TAGS
        ):
            self._skipped_tag = ""
        if self._skipped_tag:
            self._skipped[tag] += 1
        elif tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._end_line()
        elif tag in _NON_TEXT_TAGS or (attributes and _is_hidden(tag, attributes)):
            self._skipped_tag, self._skipped = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            while _ends(tag, self._current.tag):
                self._close()
            self._end_line()
            self._current = Element(tag, attributes, self._current, len(self.lines))
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._current.links += self._in_link

    def _end_tag(self, tag: str) -> None:
        if self._skipped_tag and self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipped_tag]:
                self._skipped_tag = ""
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and (depth := self._open[tag]):
            self._skipped_tag, self._in_link = "", False
            while self._open[tag] == depth:
                self._close()
        elif tag == "p":
            self._end_line()

    def _end_line(self) -> None:
        if self._text:
            line = " ".join("".join(map(html.unescape, self._text)).split())
            self._text.clear()
            if line:
                self.lines.append(line)
                self._current.parts.append(line)
                self._current.has_own_lines = True

    def _close(self) -> None:
        self._end_line()
        element = self._current
        element.stop = len(self.lines)
        content = "\n".join([element.tag, *element.parts])
        element.digest = xxhash.xxh3_64_intdigest(content.encode()) >> 1
        self._open[element.tag] -= 1
        self._current = parent = element.parent
        if parent and element.parts:
            parent.parts.append(f"<{element.digest}>")
            parent.links += element.links
            parent.link_chars += element.link_chars


def _ends(start_tag: str, open_tag: str) -> bool:
    return (
        start_tag in _BLOCK_TAGS
        if open_tag == "p"
        else open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
    )


def _is_hidden(tag: str, attributes: str) -> bool:
    lowercase_attrs = attributes.lower()
    if tag in ("html", "body") or (
        "hidden" not in lowercase_attrs and "none" not in lowercase_attrs
    ):
        return False
    attr_names = (
        attr.partition("=")[0]
        for attr in _QUOTED_PATTERN.sub("", lowercase_attrs).split()
    )
    return "hidden" in attr_names or bool(_HIDDEN_STYLE_PATTERN.search(lowercase_attrs))
