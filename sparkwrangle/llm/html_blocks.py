"""Splits a web page into the leaf blocks of its DOM: the runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from sparkwrangle.functions.text import BYTE_ORDER_MARK

# The HTML elements that begin a new block of text.
BLOCK_TAGS = {
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "body",
        "button",
        "caption",
        "center",
        "dd",
        "details",
        "dialog",
    ),
    *(
        "div",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
    ),
    *(
        "header",
        "hgroup",
        "legend",
        "li",
        "main",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "section",
        "summary",
        "table",
    ),
    *("td", "th", "tr", "ul"),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# End-tag patterns for elements whose content is not rendered as page text.
_INVISIBLE_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in (
        "iframe",
        "noscript",
        "script",
        "select",
        "style",
        "svg",
        "template",
        "textarea",
        "title",
    )
}
# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

# Inline text is suppressed only for these keywords and tags, because an inline "comment" may be part of a code listing.
_AD_KEYWORDS = {"ad", "ads", "advert", "advertisement", "sponsored"}
_SUPPRESSIBLE_TAGS = {"a", "ins", "small", "span"}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric character reference that may exceed Python's digit limit for integer parsing.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds each class, id, role and itemprop value as a tuple of lower-case words."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: tuple[tuple[str, ...], ...] = ()
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def _parse_attributes(attributes: str) -> tuple[tuple[tuple[str, ...], ...], bool]:
    """Return an element's tokenised names and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names = (tuple(word.lower() for word in _WORD.findall(name)) for name in raw_names)
    return tuple(
        filter(None, names)
    ), "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")


def _is_hidden_or_ad(attributes: str) -> bool:
    names, hidden = _parse_attributes(attributes)
    return hidden or any(_AD_KEYWORDS.intersection(name) for name in names)


class _BlockParser:
    """Tracks the block-level elements of one page, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.in_link = False
        self._stack = [Element("body")]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if self._muted_by or self._stack[-1].hidden:
            return
        self._parts.append(
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        self._link_chars += len(self._parts[-1].strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1.0), self._stack[-1])
            )
        self._parts, self._link_chars, self._muted_by = [], 0, []

    def pass_inline(self, tag: str, closing: bool, attributes: str) -> None:
        """Track link state, and suppress the text of an ad or hidden element until its end tag or the block ends."""
        if tag == "a":
            self.in_link = not closing
        if not self._muted_by:
            if not closing and attributes and _is_hidden_or_ad(attributes):
                self._muted_by.append(tag)
        elif tag == self._muted_by[0] and closing:
            self._muted_by.pop()
        elif tag == self._muted_by[0]:
            self._muted_by.append(tag)

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()) or (
            self._stack[-1].tag == "p" and tag != "button"
        ):
            self._pop()
        self._open[tag] += 1
        names, hidden = _parse_attributes(attributes) if attributes else ((), False)
        self._stack.append(
            Element(tag, self._stack[-1], names, hidden or self._stack[-1].hidden)
        )

    def close(self, tag: str) -> None:
        self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        self.in_link = False
        return tag


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = int(page.startswith(BYTE_ORDER_MARK))
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in ("body", "hr"):
            parser.end_block()
        elif tag in BLOCK_TAGS and closing:
            parser.close(tag)
        elif tag in BLOCK_TAGS:
            parser.open(tag, attributes)
        elif tag in _SUPPRESSIBLE_TAGS:
            parser.pass_inline(tag, bool(closing), attributes)
        elif tag == "br":
            parser.add_text(" ")
        elif (
            tag in _INVISIBLE_END_TAGS and not closing and not attributes.endswith("/")
        ):
            end_tag = _INVISIBLE_END_TAGS[tag].search(page, position)
            position = end_tag.end() if end_tag else len(page)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks
