"""Parse possibly malformed HTML into text blocks and a tree that describes the page's tag structure."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from skerry.llm.furniture import ADVERT_CAPTION, COMMENTS_CAPTION, names_furniture
from skerry.llm.wrappers import (
    HEADINGS,
    LINK_DENSITY_THRESHOLD,
    STANDALONE_PARAGRAPH_LABEL,
    TEXT_LABEL,
    Term,
    fold_repeats,
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME = re.compile(r"[a-z\d]+(?:[-_]+[a-z\d]+)*")
_NUMERIC_SUFFIXES = {
    "class": re.compile(r"[-_]\d+\b"),
    "id": re.compile(r"\d+\b"),
    "role": re.compile(r"\d+\b"),
}
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

# HTML tag groups: block-level elements, elements with ignored content, void elements, and implicit close rules.
_BLOCK_TAGS = HEADINGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset("audio button canvas label object select svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICIT_CLOSE_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}
_IGNORED_NAMES = frozenset(
    ("hidden", "ad", "ads", "advert", "advertisement", "sponsored")
)

# Prepended to a heading's tag to name the synthetic section it implies. Cannot collide with a parsed tag.
_IMPLIED_LABEL_PREFIX = "#under-"

# A comment count within this many characters of a title is part of the byline, which precedes the article.
_BYLINE_CHARS = 120

# A container that starts with an advert caption is treated as an advert if it has at most this many blocks.
_ADVERT_BLOCKS = 2

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 100


class ParsedPage(NamedTuple):
    """A page's tag tree, whose slots hold block indices, plus each block's text and link character count."""

    shape: Term
    blocks: list[str]
    link_chars: list[int]


def parse_page(html: str) -> ParsedPage:
    """Parse HTML into a tree of block elements. Inline tags contribute only text; scripts and similar are dropped."""
    parser = _PageParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.text(text)
        if not tag:
            continue
        if (tag := tag.lower()) not in _BLOCK_TAGS and not (
            "-" in tag and names_furniture(tag)
        ):
            parser.inline(tag, attributes, bool(closing))
        elif closing:
            parser.end(tag)
        else:
            parser.start(tag, attributes)
    parser.text(parts[-1])
    parser.end("body")
    return parser.page


class _OpenElement(NamedTuple):
    """An unclosed element and the index of its first text block."""

    tag: str
    element: Term
    first_block: int


class _PageParser:
    """Tracks the stack of open elements and buffers the current text block."""

    def __init__(self):
        self.page = ParsedPage(Term("body"), [], [])
        self._open = [_OpenElement("body", self.page.shape, 0)]
        self._open_tags = Counter(body=1)
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted = []
        self._links = 0
        self._follows_rule = False
        self._follows_break = False
        self._chars_since_title = 0

    def text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text := unescape(text))
            self._linked += self._in_link * len(text)
            self._follows_break &= text.isspace()

    def inline(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "hr":
            self._flush()
            self._follows_rule = True
        elif is_closing:
            self._in_link &= tag != "a"
            if self._muted[-1:] == [tag]:
                self._muted.pop()
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._in_link |= tag == "a"
            self._links += tag == "a"
            if (
                self._muted[-1:] == [tag]
                or not self._muted
                and _is_ignored(tag, attributes)
            ):
                self._muted.append(tag)

    def start(self, tag: str, attributes: str) -> None:
        self._flush()
        tags_to_close = _IMPLICIT_CLOSE_TAGS.get(tag, ())
        while (
            (innermost := self._open[-1].tag) == "p"
            or innermost in HEADINGS
            or innermost in tags_to_close
        ):
            self._close()
        if (
            tag in HEADINGS
            and innermost.startswith(_IMPLIED_LABEL_PREFIX)
            and tag <= innermost.removeprefix(_IMPLIED_LABEL_PREFIX)
        ):
            self._close()
        self._enter(tag, _build_label(tag, attributes) if attributes else tag)

    def end(self, tag: str) -> None:
        self._flush()
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._end_heading(tag)
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _end_heading(self, tag: str) -> None:
        """Close a heading. If it is a comments heading that follows article text, open a synthetic comments section."""
        is_comments_heading = tag != "h1" and self._is_captioned(
            COMMENTS_CAPTION, most_blocks=1
        )
        if is_comments_heading:
            self._open[-1].element.label += ".comments"
        self._close()
        follows_prose = any(
            term.is_prose for term in self._open[-1].element.children[-2:-1]
        )
        if tag == "h1" or tag == "h2" and not (is_comments_heading or follows_prose):
            self._chars_since_title = 0
        if (
            is_comments_heading
            and self._chars_since_title > _BYLINE_CHARS
            and not self._open[-1].tag.startswith(_IMPLIED_LABEL_PREFIX)
        ):
            self._enter(_IMPLIED_LABEL_PREFIX + tag, "section.comments")

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and a second consecutive one as the end of the block."""
        if self._follows_break and not self._muted:
            self._flush()
        self.text(" ")
        self._follows_break = not self._muted

    def _is_captioned(self, pattern: re.Pattern, most_blocks: int) -> bool:
        """Return whether the innermost element has at most ``most_blocks`` blocks and its first matches ``pattern``."""
        blocks = self.page.blocks
        first_block = self._open[-1].first_block
        return 0 < len(blocks) - first_block <= most_blocks and bool(
            pattern.fullmatch(blocks[first_block])
        )

    def _enter(self, tag: str, label: str) -> None:
        element = Term(label)
        self._open[min(len(self._open), _MAX_DEPTH) - 1].element.children.append(
            element
        )
        self._open.append(_OpenElement(tag, element, len(self.page.blocks)))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if self._open[-1].tag in ("div", "section") and self._is_captioned(
            ADVERT_CAPTION, _ADVERT_BLOCKS
        ):
            self._open[-1].element.label += ".advert"
        tag, element, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        non_empty = [
            child for child in element.children if child.children or child.members
        ]
        element.children = fold_repeats(non_empty) if len(non_empty) > 1 else non_empty
        element.describe()
        return tag

    def _flush(self) -> None:
        """Emit any buffered text as a block and reset the buffer."""
        self._muted.clear()
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1].element
            element.children.append(Term(TEXT_LABEL, members=[len(self.page.blocks)]))
            self.page.blocks.append(text)
            self._chars_since_title += len(text)
            self.page.link_chars.append(min(self._linked, len(text)))
            is_link_row = (
                self._links > 1 and self._linked > LINK_DENSITY_THRESHOLD * len(text)
            )
            if element.label == "p" and (is_link_row or self._follows_rule):
                element.label = STANDALONE_PARAGRAPH_LABEL + (
                    "links" if is_link_row else "ruled"
                )
            self._follows_rule = False
        self._pieces, self._linked, self._links = [], 0, 0


def _is_ignored(tag: str, attributes: str) -> bool:
    if tag in _IGNORED_TAGS:
        return True
    may_be_ignored = (
        "class" in attributes or "hidden" in attributes or "style" in attributes
    )
    return may_be_ignored and not _IGNORED_NAMES.isdisjoint(
        _build_label(tag, attributes).split(".")[1:]
    )


def _build_label(tag: str, attributes: str) -> str:
    """Join the tag with its class, id and role names. Numeric suffixes are stripped because they vary by page."""
    names = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = _CAMEL_CASE_BOUNDARY.sub("-", "".join(value_groups)).lower()
        if name in _NUMERIC_SUFFIXES:
            names.update(_NAME.findall(_NUMERIC_SUFFIXES[name].sub("", value)))
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            names.add("hidden")
        elif (name, value) == ("aria-hidden", "true") and tag in _BLOCK_TAGS:
            names.add("hidden")
        elif name == "aria-label" and (
            COMMENTS_CAPTION.fullmatch(value) or ADVERT_CAPTION.fullmatch(value)
        ):
            names.add("aside")
    return ".".join([tag, *sorted(names)])
