"""Parse an HTML page into ordered text blocks and the hashed element subtrees that span them.

Only block-level elements are tracked; inline markup is stripped. The parser tolerates unclosed
tags, unmatched end tags and arbitrarily deep nesting, and runs in time linear in the page length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64, xxh64_intdigest

PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead pre blockquote caption figcaption summary".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner header footer
    contentinfo sidebar complementary widget related share social search cookie cookies consent
    notice alert popup modal dialog newsletter subscribe ad ads advert adverts advertisement sponsor
    sponsored promo comment comments replies""".split()
)
_BLOCK_TAGS = PROSE_TAGS.union(
    BOILERPLATE_TAGS,
    "article main div section ul ol dl table tbody figure details fieldset address center".split(),
)
# Elements whose content is raw text or is not rendered.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "svg")
}
# The open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLICITLY_CLOSED_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLICITLY_CLOSED_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


@dataclass(slots=True)
class Subtree:
    """An element spanning the text blocks from `start` (inclusive) to `end` (exclusive).

    `place` is its DOM path hash: the tags and labels from the root down, independent of content.
    """

    tag: str
    start: int
    place: int = 0
    end: int = 0
    role: str | None = None
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    hasher: xxh64 = field(default_factory=xxh64)

    @property
    def digest(self) -> int:
        """Content hash, equal for subtrees with the same elements and text. Ignores attributes."""
        return int.from_bytes(self.hasher.digest(), signed=True)


class Outline:
    """A parsed page: decoded, whitespace-normalised text `blocks` and the non-empty `subtrees`.

    A subtree's `role` is inferred from its markup: "article", "main", "clutter" or None.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", 0)]
        self._open_tags = Counter()
        parts, link_chars, in_link = [], 0, False
        for text, closing, tag, attributes in _tokenize_html(html):
            if text:
                parts.append(_unescape_text(text))
                link_chars += len(parts[-1].strip()) if in_link else 0
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag in _BLOCK_TAGS or tag in ("br", "hr", ""):
                if parts:
                    self._add_block(" ".join("".join(parts).split()), link_chars)
                    parts, link_chars = [], 0
                if closing:
                    in_link = False
                    self._close(tag)
                elif tag in _BLOCK_TAGS:
                    self._start(tag, attributes)
        while len(self._open) > 1:
            self._end_innermost()
        self.chars = self._open[0].chars

    def _add_block(self, text: str, link_chars: int) -> None:
        if text:
            self.blocks.append(text)
            parent = self._open[-1]
            parent.hasher.update(text.encode() + b"\n")
            parent.chars += len(text)
            parent.link_chars += link_chars

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end_innermost()
        parent = self._open[-1]
        attrs = _parse_attributes(attributes)
        labels = _extract_labels(attrs)
        role = _infer_role(tag, attrs, labels, parent.in_article)
        element = Subtree(
            tag, len(self.blocks), role=role, has_title=tag in ("h1", "main")
        )
        element.place = (
            xxh64_intdigest(" ".join([tag, *labels]).encode(), parent.place) >> 1
        )
        element.in_article = parent.in_article or role in ("article", "main")
        element.hasher.update(f"<{tag} {element.in_article}>".encode())
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._end_innermost()
            self._end_innermost()

    def _end_innermost(self) -> None:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        if element.chars:
            element.end = len(self.blocks)
            self.subtrees.append(element)
            parent.hasher.update(element.hasher.digest())
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_title |= element.has_title


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Yield `(preceding text, "/" or "", tag, attributes)` per tag, ending with the sentinel tag ""."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = match.groups()
        tag = tag and tag.lower()
        yield html[pos : match.start()], closing, tag, attributes
        pos = match.end()
        if (
            tag in _HIDDEN_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            pos = _HIDDEN_TAG_END_PATTERNS[tag].search(html, pos).end()
    yield html[pos:], "", "", ""


def _unescape_text(text: str) -> str:
    """Decode character references, truncating numeric ones to stay within Python's int digit limit."""
    return unescape(
        _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }


def _extract_labels(attrs: dict[str, str]) -> list[str]:
    """Return the words in an element's class, id and role, dropping numbers as in `post-17`."""
    values = (attrs[name] for name in ("class", "id", "role") if name in attrs)
    return re.findall("[a-z]+", " ".join(values)) if attrs else []


def _infer_role(
    tag: str, attrs: dict[str, str], labels: list[str], in_article: bool
) -> str | None:
    boilerplate_markers = {tag} if tag in BOILERPLATE_TAGS else set()
    if attrs:
        boilerplate_markers |= BOILERPLATE_KEYWORDS.intersection(labels)
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            boilerplate_markers.add("hidden")
    # A header inside an article contains its title, so it is not boilerplate.
    if boilerplate_markers and not (in_article and boilerplate_markers == {"header"}):
        return "clutter"
    role = attrs.get("role", tag)
    return role if role in ("article", "main") else None
