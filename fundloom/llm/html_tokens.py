"""Tokenise HTML into a well-nested sequence of start tags, end tags and text blocks.

A token's key is a hash of its element path and, for a text block, its text.
Inline markup produces no tokens, and omitted end tags are inserted.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

TEXT = "#"
CLOSING = "/"

# HTML elements that start a new text block. Break tags have no content of their own.
_BREAK_TAGS = {"br", "hr"}
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void and document-level elements, which produce no token regardless of their attributes.
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Layout elements, one of which contains the page's main text.
CONTAINER_TAGS = {"article", "center", "div", "main", "page", "section", "table", "td"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select svg".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice promo related share sidebar social sponsor sponsored".split()
)
# A modifier class such as "has-sidebar" describes an element's context, not the element itself.
_MODIFIER_PREFIXES = ("has", "with", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_LETTERS = re.compile("[a-z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A start tag, end tag or text block.

    ``mark`` is a tag name, ``CLOSING`` or ``TEXT``, and ``element`` is the key of the element's
    start tag. ``prose`` and ``links`` count a block's characters outside and inside links. For
    boilerplate or hidden elements, both are zero and ``text`` is empty.
    """

    key: int
    mark: str
    element: int = 0
    text: str = ""
    prose: int = 0
    links: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    key: int
    is_furniture: bool
    children: dict = field(default_factory=dict)


def tokenise(html: str) -> list[Token]:
    """Tokenise a full page, wrapping it in a root ``page`` element. Accepts any string."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._open = [_Element("", 2, False)]
        self._tokens = [Token(2, "page", 2)]
        self._n_open = Counter()
        self._texts = []
        self._n_linked = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._texts.append(text)
        if self._link_depth:
            self._n_linked += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_boilerplate |= (
            tag in _BOILERPLATE_TAGS or tag == "header" and not self._n_open["article"]
        )
        if tag not in _BLOCK_TAGS and (
            not is_boilerplate or tag in _IGNORED_TAGS or attributes[-1:] == "/"
        ):
            return
        self._end_block()
        while tag in _BLOCK_TAGS and (
            (top := self._open[-1].tag) == "p" or top in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end_element()
        parent, selector = self._open[-1], f"{tag}.{name}"
        if tag in CONTAINER_TAGS:
            # Distinguish unnamed siblings, such as layout table cells, by position.
            parent.children[selector] = position = parent.children.get(selector, 0) + 1
            selector += str(position)
        key = xxh3_64_intdigest(selector.encode(), parent.key) >> 2 << 1
        self._open.append(
            _Element(tag, key, is_boilerplate or parent.is_furniture and tag != "main")
        )
        self._n_open[tag] += 1
        self._tokens.append(Token(key, tag, key))

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open.get(tag):
            while self._end_element() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()

    def finish(self) -> list[Token]:
        while self._open:
            self._end_element()
        return self._tokens

    def _end_element(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        self._tokens.append(Token(element.key + 1, CLOSING, element.key))
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return element.tag

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            n_link_chars = min(self._n_linked, len(text))
            key = xxh3_64_intdigest(text.encode(), element.key) >> 1
            content = (
                ()
                if element.is_furniture
                else (text, len(text) - n_link_chars, n_link_chars)
            )
            self._tokens.append(Token(key, TEXT, element.key, *content))
        self._texts, self._n_linked = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the first class, id or role (letters only) and a boilerplate-or-hidden flag."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    base_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(
        _LETTERS.findall(base_names)
    )
    return "".join(_LETTERS.findall("".join(names[:1]))), is_boilerplate
