"""Parse HTML into elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
DOCUMENT_TAGS = frozenset("body head html".split())

# Start tag -> (open tags it implicitly closes, ancestor tags that limit the search scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_NESTING_DEPTH = 512

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,}")
_SERIAL_NUMBER = re.compile(r"[-_]\d+$")


class Element(NamedTuple):
    """An HTML element. ``parent`` and ``box`` (the nearest block element) index ``Page.elements``.

    ``token`` is a hash of the path from the root, which distinguishes a tag's roles across pages.
    """

    token: int
    tag: str
    parent: int
    box: int
    in_link: bool
    unread: bool
    furniture: bool


class Block(NamedTuple):
    """A text block in the element at index ``box``. ``prose`` is its length excluding link text."""

    token: int
    text: str
    box: int
    prose: int


class Page(NamedTuple):
    """A page's elements and text blocks, in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def hash_token(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str) -> Page:
    """Parse HTML, skipping text in scripts, styles, comments, controls and hidden elements."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        (closing_slash, tag, attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not closing_slash and not attributes.endswith("/"):
            position = _RAW_ENDS[tag].search(html, position).end()
        elif tag in ("br", "hr"):
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and tag not in DOCUMENT_TAGS
            and tag not in RAW_TEXT_TAGS
        ):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page([Element(0, "body", 0, 0, False, False, False)], [])
        self._open, self._open_tags = [0], Counter()
        self._texts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        current_element = self.page.elements[self._open[-1]]
        if text and not current_element.unread:
            self._texts.append(unescape(_HUGE_REFERENCE.sub("&#xfffd", text)))
            self._linked += len(self._texts[-1]) if current_element.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element_index = self.page.elements[self._open[-1]].box
            token = hash_token(text, self.page.elements[element_index].token + 1)
            self.page.blocks.append(
                Block(token, text, element_index, max(len(text) - self._linked, 0))
            )
        self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close("p")
        if len(self._open) > MAX_NESTING_DEPTH:
            self.close(self.page.elements[self._open[-1]].tag)
        if tag in IMPLIED_END_TAGS:
            self._close_implied(*IMPLIED_END_TAGS[tag])
        name, is_hidden, is_boilerplate = _parse_attributes(attributes)
        index = len(self.page.elements)
        parent = self.page.elements[self._open[-1]]
        element = Element(
            token=hash_token(f"{tag} {name}", parent.token),
            tag=tag,
            parent=self._open[-1],
            box=index if tag in BLOCK_TAGS else parent.box,
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            unread=parent.unread or is_hidden or tag in IGNORED_TAGS,
            furniture=is_boilerplate or tag in BOILERPLATE_TAGS,
        )
        self.page.elements.append(element)
        self._open.append(index)
        self._open_tags[tag] += 1
        if tag in IGNORED_TAGS and attributes.endswith("/"):
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        while self._open_tags.get(tag):
            innermost = self.page.elements[self._open[-1]].tag
            if innermost in BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                return

    def _close_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(map(self._open_tags.get, tags_to_close)):
            tags = (self.page.elements[index].tag for index in reversed(self._open))
            nearest = next(
                tag for tag in tags if tag in tags_to_close or tag in scope_tags
            )
            if nearest in tags_to_close:
                self.close(nearest)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return ``(name, is_hidden, is_boilerplate)``, where ``name`` distinguishes sibling elements."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    element_id = values.get("id", "")
    words = _NAME_WORDS.findall(
        " ".join([*classes, element_id, values.get("role", "")])
    )
    return (
        _SERIAL_NUMBER.sub("", classes[0] if classes else element_id),
        "hidden" in values or bool(_INVISIBLE.search(values.get("style", ""))),
        not BOILERPLATE_NAMES.isdisjoint(map(str.lower, words)),
    )
