"""Tokenize raw HTML into a well-nested stream of block tags and text.

Comments, scripts, styles and other non-rendered content are dropped, inline tags are replaced by their text, and
missing end tags are inserted. Runs in linear time in the size of the page, even for malformed HTML.
"""

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple

OPEN, CLOSE, TEXT = "open", "close", "#text"

# HTML elements by category: inline, treated as empty, and not rendered.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param track".split()
)
_HIDDEN_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
    "svg",
)
# Open elements that each start tag implicitly closes. In addition, any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Elements nested deeper than this only act as text block separators.
_MAX_NESTING_DEPTH = 64

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(?P<unseen>{'|'.join(_HIDDEN_TAGS)})(?![^\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Python rejects integer strings with thousands of digits. Truncated to eight, the code point is still out of range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Token(NamedTuple):
    """An opening tag with its label, a closing tag, or a text block with its count of link characters."""

    kind: str
    value: str = ""
    link_chars: int = 0


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tokens. A label is the tag name and the words of its class, id and role, joined with dots."""
    open_tags: list[str] = []
    for text_token, tag, attributes in _blocks(html):
        if text_token:
            yield text_token
        if tag in _EMPTY_TAGS:
            continue
        depth = len(open_tags)
        if attributes is None:
            depth -= open_tags[::-1].index(tag) + 1 if tag in open_tags else 0
        else:
            while depth and open_tags[depth - 1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                depth -= 1
        while len(open_tags) > depth:
            yield Token(CLOSE, open_tags.pop())
        if (
            attributes is not None
            and depth < _MAX_NESTING_DEPTH
            and not attributes.endswith("/")
        ):
            open_tags.append(tag)
            yield Token(OPEN, _label(tag, attributes) if attributes else tag)
    yield from (Token(CLOSE, tag) for tag in reversed(open_tags))


def _blocks(html: str) -> Iterator[tuple[Token | None, str, str | None]]:
    """Yield the preceding text (if any), name and attributes of each block tag. Attributes are None for end tags."""
    parts = []
    link_chars = 0
    in_link = False
    position = 0
    for match in chain(_MARKUP_RE.finditer(html), [None]):
        if text := html[position : match.start() if match else None]:
            parts.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += in_link * len(parts[-1].strip())
        position = match.end() if match else position
        tag = (match["tag"] or "").lower() if match else "br"
        if tag == "a":
            in_link = not match["end"]
        if tag and tag not in _INLINE_TAGS:
            block = _normalize_whitespace("".join(parts)) if parts else ""
            attributes = match["attributes"] if match and not match["end"] else None
            yield (
                Token(TEXT, block, min(link_chars, len(block))) if block else None
            ), tag, attributes
            parts, link_chars = [], 0
            in_link = in_link and attributes is not None


def _normalize_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most blocks need no splitting.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _label(tag: str, attributes: str) -> str:
    """Build an element's label, ignoring digits in attributes as they only number instances of a template element."""
    words = set()
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            words.update(map(str.lower, _NAME_PART_RE.findall(value)))
        elif (
            name.lower() == "hidden"
            or name.lower() == "style"
            and _DISPLAY_NONE_RE.search(value)
        ):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])
