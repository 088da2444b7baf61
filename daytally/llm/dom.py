"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape


class NodeFlag(IntFlag):
    """Semantic flags derived from an element's tag and attribute tokens."""

    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()
    SHARING = auto()
    HIDDEN = auto()
    CONTENT = auto()
    ARTICLE = auto()
    MAIN = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST_OR_TABLE = auto()
    CLUTTER = (
        MENU
        | HEADER
        | FOOTER
        | SIDEBAR
        | NOTICE
        | ADVERT
        | FORM
        | COMMENTS
        | SHARING
        | HIDDEN
    )


# Block-level tags, grouped by flag. Other tags are treated as inline.
_TAGS_BY_FLAG = {
    NodeFlag.MENU: "nav menu",
    NodeFlag.HEADER: "header",
    NodeFlag.FOOTER: "footer",
    NodeFlag.SIDEBAR: "aside",
    NodeFlag.NOTICE: "dialog",
    NodeFlag.FORM: "form fieldset legend label button search",
    NodeFlag.ARTICLE: "article",
    NodeFlag.MAIN: "main",
    NodeFlag.TITLE: "h1",
    NodeFlag.HEADING: "h2 h3 h4 h5 h6",
    NodeFlag.PARAGRAPH: "p pre blockquote figure figcaption",
    NodeFlag.LIST_OR_TABLE: "ul ol li dl dt dd table caption thead tbody tfoot tr td th",
    NodeFlag(0): "div section center address details summary hgroup hr",
}
# Keywords in class, id and role attributes that set each flag.
_ATTRIBUTE_WORDS_BY_FLAG = {
    NodeFlag.MENU: "nav navbar navigation topnav menu menubar breadcrumb breadcrumbs pagination pager toolbar tags",
    NodeFlag.HEADER: "header masthead topbar",
    NodeFlag.FOOTER: "footer foot contentinfo colophon copyright legal",
    NodeFlag.SIDEBAR: "sidebar side aside complementary rail widget related recommended popular trending",
    NodeFlag.NOTICE: "cookie cookies consent gdpr notice banner alert popup modal dialog overlay disclaimer",
    NodeFlag.ADVERT: "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    NodeFlag.FORM: "form search login signup subscribe newsletter",
    NodeFlag.COMMENTS: "comment comments commentlist reply replies respond responses discussion",
    NodeFlag.SHARING: "share sharing social",
    NodeFlag.CONTENT: "article content entry main post story text body",
}
# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = (
    "script style title textarea noscript template iframe select svg".split()
)
# Inline elements that are also used as layout containers.
_WRAPPER_TAGS = ("span", "ins")
_TEXT_CONTAINER_MASK = int(
    NodeFlag.TITLE | NodeFlag.HEADING | NodeFlag.PARAGRAPH | NodeFlag.LIST_OR_TABLE
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAG_RULES = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_TAG_TO_FLAG = {
    tag: int(flag) for flag, tags in _TAGS_BY_FLAG.items() for tag in tags.split()
}
_WORD_TO_FLAG = {
    word: int(flag)
    for flag, words in _ATTRIBUTE_WORDS_BY_FLAG.items()
    for word in words.split()
}
_IMPLIED_END_TAGS = {
    tag: {"p", *_IMPLIED_END_TAG_RULES.get(tag, "").split()} for tag in _TAG_TO_FLAG
}
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in _SKIPPED_TAGS
}
# Matches a tag, comment or declaration without backtracking, even if it is truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python's int() rejects strings with thousands of digits, and no valid code point needs more than seven.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass
class Nodes:
    """DOM nodes for a batch of pages, stored in document order so that each subtree is a contiguous range."""

    roots: list[int] = field(default_factory=list)
    # One entry per node. A root is its own parent, and only leaves have text.
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)


def parse(pages: list[str]) -> Nodes:
    """Parse full HTML pages, even if malformed, decoding character references and collapsing whitespace in each block."""
    nodes = Nodes()
    for html in pages:
        _PageParser(nodes).read(html)
    return nodes


class _PageParser:
    def __init__(self, nodes: Nodes):
        self._nodes, root = nodes, len(nodes.parents)
        self._open = [("", root)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        nodes.roots.append(root)
        self._add(0)

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            closing_slash, tag, attributes = markup.groups("")
            tag, pos = tag.lower(), markup.end()
            if (
                tag in _TAG_TO_FLAG
                or "-" in tag
                or (
                    tag in _WRAPPER_TAGS
                    and self._stands_alone(tag, closing_slash, attributes)
                )
            ):
                self._end_block()
                self._close(tag) if closing_slash else self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "br":
                self._parts.append(" ")
            elif (
                tag in _SKIPPED_TAG_END_PATTERNS
                and not closing_slash
                and not attributes.endswith("/")
            ):
                pos = _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos).end()
        self._text(html[pos:])
        self._end_block()
        while self._open:
            self._pop()

    def _stands_alone(self, tag: str, closing_slash: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate between blocks (e.g. an ad slot), not part of a sentence."""
        if closing_slash or self._open_tags[tag]:
            return self._open_tags[tag] > 0
        if (
            self._nodes.marks[self._open[-1][1]] & _TEXT_CONTAINER_MASK
            or not _parse_attribute_flags(attributes) & NodeFlag.CLUTTER
        ):
            return False
        return not any(map(str.strip, reversed(self._parts)))

    def _text(self, raw: str) -> None:
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
            if "&" in raw
            else raw
        )
        self._parts.append(text)
        self._link_chars += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).lstrip("\ufeff").split()):
                self._add(0, text, min(self._link_chars, len(text)))
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag != "hr":
            self._open.append(
                (
                    tag,
                    self._add(
                        _TAG_TO_FLAG.get(tag, 0) | _parse_attribute_flags(attributes)
                    ),
                )
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes.ends[node] = len(self._nodes.ends)
        return tag

    def _add(self, flags: int, text: str = "", link_chars: int = 0) -> int:
        nodes = self._nodes
        node = len(self._nodes.parents)
        nodes.parents.append(self._open[-1][1])
        nodes.depths.append(len(self._open) if node > nodes.roots[-1] else 0)
        nodes.ends.append(node + 1)
        nodes.marks.append(flags)
        nodes.texts.append(text)
        nodes.link_chars.append(link_chars)
        return node


@lru_cache(1024)
def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _WORD_PATTERN.findall(value):
                flags |= _WORD_TO_FLAG.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= int(NodeFlag.HIDDEN)
    return flags
