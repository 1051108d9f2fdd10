"""Parse an HTML page into text blocks and hash every element subtree that contains text.

Parsing runs in linear time and never fails: unclosed, unmatched and misnested tags are handled
much as a browser would handle them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Content zones: how strongly the markup indicates that text is part of the article.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
# Boilerplate labels: how strongly the markup indicates that an element is boilerplate (FRAME).
# Forms and names like "content-sidebar-wrap" are ambiguous: some sites wrap the article in one.
CONTENT, DOUBTFUL, FRAME = range(3)

# Block-level elements, which break the text flow, and void elements, which have no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements whose content is not readable text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Tags, and keywords in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer menu nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar sponsor sponsored subscribe".split()
)
HEADER_KEYWORDS = frozenset(["header", "masthead"])
# A class with one of these prefixes describes the article rather than the element's purpose.
QUALIFIERS = frozenset("category has no tag with without".split())
# Blocks with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.6

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|[!?][^>]*>?"
    r"|(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({ATTRIBUTE_LIST_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
# Character references far outside the Unicode range, which may exceed Python's int digit limit.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class TextBlock:
    """Text between two block-level tags. ``is_link`` is true if it is mostly link text."""

    text: str
    zone: int
    is_link: bool


@dataclass(slots=True)
class Subtree:
    """The blocks in the range ``[start, stop)``. ``key`` is a hash of their tag paths and text."""

    key: int
    start: int
    stop: int
    mark: int


@dataclass(slots=True)
class _Element:
    tag: str
    block_depth: int
    zone: int = UNMARKED
    in_link: bool = False
    silent: bool = False
    mark: int = CONTENT
    in_frame: bool = False
    holds_article: bool = False
    holds_headline: bool = False
    path: int = 0
    start: int = 0
    children: list[int] = field(default_factory=list)


class ParsedPage:
    """An HTML page parsed into text ``blocks``, in document order, and hashed ``subtrees``."""

    def __init__(self, html: str) -> None:
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._stack = [_Element("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0
        self._has_headline = False

        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close(1)
        self._flush()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].silent:
            self._text.append(
                text := unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            if self._stack[-1].in_link:
                self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS and not self._stack[-1].silent
        if is_block:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._stack[depth := self._stack[-1].block_depth].tag in tags_to_close
            ):
                self._close(depth)
            self._flush()
        elif tag == "a":
            self._end(tag)
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and attributes.endswith("/")):
            self._add_text(" " * (tag == "br"))
            return

        parent, depth = self._stack[-1], len(self._stack)
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        should_classify = attributes and not (
            self._depths["pre"] or self._depths["code"]
        )
        label, is_main = (
            _classify_attributes(attributes, parent.zone)
            if should_classify
            else (CONTENT, False)
        )
        label = (
            CONTENT
            if tag in ("html", "body")
            else max(label, _classify_tag(tag, parent.zone))
        )
        zone = IN_ARTICLE if tag == "article" else IN_MAIN * (tag == "main" or is_main)
        is_headline = not parent.in_frame and (
            tag == "h1"
            or (tag == "h2" and parent.zone == IN_ARTICLE and not self._has_headline)
        )
        self._has_headline |= is_headline
        element = _Element(
            tag,
            depth if is_block else parent.block_depth,
            max(zone, parent.zone),
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            silent=parent.silent
            or tag in IGNORED_TAGS
            or (label != CONTENT and not is_block),
            mark=label,
            in_frame=parent.in_frame or label == FRAME,
            holds_article=zone == IN_MAIN
            or (tag == "h1" and parent.zone == IN_ARTICLE),
            holds_headline=is_headline,
        )
        if is_block:
            element.path = _hash(tag, self._stack[parent.block_depth].path)
            element.start = len(self.blocks)
        self._stack.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Inline tags never close a block; most unmatched tags are ignored."""
        if depths := self._depths[tag]:
            if tag in BLOCK_TAGS or depths[-1] > self._stack[-1].block_depth:
                self._close(depths[-1])
        elif tag == "br":
            self._add_text(" ")
        elif tag == "p" and not self._stack[-1].silent:
            self._flush()

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            is_block = self._stack[-1].block_depth == len(self._stack) - 1
            if is_block:
                self._flush()
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if is_block and element.children:
                parent = self._stack[self._stack[-1].block_depth]
                parent.holds_article |= element.holds_article
                parent.holds_headline |= element.holds_headline
                key, *other_keys = element.children
                key = _hash(repr(other_keys), key) if other_keys else key
                parent.children.append(key)
                label = self._mark_of_closed(element)
                if other_keys or label != CONTENT:
                    self.subtrees.append(
                        Subtree(key, element.start, len(self.blocks), label)
                    )

    def _mark_of_closed(self, element: _Element) -> int:
        if element.holds_article:
            return CONTENT
        if element.holds_headline:
            return element.mark
        if element.mark != CONTENT:
            return FRAME
        # After the headline, an <article> starting with a link is likely a teaser for another one.
        is_article_after_headline = element.tag == "article" and self._has_headline
        return (
            DOUBTFUL
            if is_article_after_headline and self.blocks[element.start].is_link
            else CONTENT
        )

    def _flush(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            parent = self._stack[self._stack[-1].block_depth]
            parent.children.append(key := _hash(text, parent.path))
            self.subtrees.append(
                Subtree(key, len(self.blocks), len(self.blocks) + 1, CONTENT)
            )
            self.blocks.append(
                TextBlock(
                    text, parent.zone, self._linked / len(text) > MAX_LINK_DENSITY
                )
            )
        self._text, self._linked = [], 0


def _classify_tag(tag: str, zone: int) -> int:
    """Return a tag's boilerplate label. HTML uses nested <article> elements for user comments."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and zone == UNMARKED):
        return FRAME
    return (
        DOUBTFUL
        if tag == "form" or (tag == "article" and zone == IN_ARTICLE)
        else CONTENT
    )


def _classify_attributes(attributes: str, zone: int) -> tuple[int, bool]:
    """Return the boilerplate label implied by the attributes, and whether the role is "main"."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, element_id, role = (values.get(key, "") for key in ("class", "id", "role"))
    names = f"{classes} {element_id} {role}".lower().split()
    words = set(names)
    # Ids inside an article are often heading slugs like "related-work", so only match them whole.
    for name in f"{classes} {'' if zone == IN_ARTICLE else element_id} {role}".split():
        parts = re.findall(
            "[a-z]+", f"{CAMEL_CASE_BOUNDARY_PATTERN.sub(' ', name)} {name}".lower()
        )
        if parts and parts[0] not in QUALIFIERS:
            words.update(parts)

    style = values.get("style", "").lower().replace(" ", "")
    is_boilerplate = (
        "hidden" in values
        or "display:none" in style
        or not BOILERPLATE_KEYWORDS.isdisjoint(names)
        or (zone == UNMARKED and not words.isdisjoint(HEADER_KEYWORDS))
    )
    label = (
        FRAME
        if is_boilerplate
        else CONTENT if words.isdisjoint(BOILERPLATE_KEYWORDS) else DOUBTFUL
    )
    return label, role.lower() == "main"


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
