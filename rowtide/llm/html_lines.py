"""Parse a web page into text lines, each classified by its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block elements start a new line, void elements have no content, and raw text elements aren't parsed as markup.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICIT_CLOSE_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords that mark a content region, which contains the article and possibly other content.
_REGION_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    rf"<(?:({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class LineRole(IntEnum):
    """The role of a line, inferred from its markup."""

    TEXT = 0
    PROSE = 1  # in an article or region, but not in a nested div or a block with other attribute hints
    HEADLINE = 2
    LINKS = 3  # mostly link text
    FURNITURE = 4


class PageLines(NamedTuple):
    """The text, role and area of each line of a page, in document order.

    Areas are numbered per page: positive for an article, negative for a region, and 0 outside both. `headed`
    is the [start, end) index range of the lines from the first headline to the end of its parent element.
    """

    texts: list[str]
    roles: list[int]
    areas: list[int]
    headed: list[int]


class _Element(NamedTuple):
    """An open element and the state that applies to the text inside it."""

    tag: str = ""
    area: int = 0
    is_prose: bool = False
    is_headline: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_muted: bool = False


def page_lines(html: str) -> PageLines:
    """Extract the non-empty text blocks, decoding character references and collapsing whitespace to single spaces.

    Scripts, styles and comments are skipped. Unclosed elements are allowed, and unmatched end tags are ignored.
    """
    reader, position = _LineReader(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            reader.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
    reader.add_text(html[position:])
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self):
        self.lines = PageLines([], [], [], [0, 0])
        self._headed_depth = None
        self._open = [_Element()]
        self._open_tags = Counter()
        self._areas = 0
        self._parts = []
        self._link_chars = 0
        self._holder = None

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_muted:
            self._parts.append(text := unescape(text))
            self._link_chars += len(text) * element.is_link
            self._holder = self._holder or element

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.texts.append(text)
            self.lines.roles.append(self._role(len(text)))
            self.lines.areas.append(self._holder.area)
            if self._headed_depth:
                self.lines.headed[1] += 1
        self._parts, self._link_chars, self._holder = [], 0, None

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._pop("p")
        if tag in _IMPLICIT_CLOSE_TAGS and self._open[-1].tag == tag:
            self._pop(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(
                self._inside(
                    tag,
                    (
                        _extract_attribute_hints(attributes)
                        if tag not in ("html", "body")
                        else frozenset()
                    ),
                )
            )
            self._open_tags[tag] += 1
        if (
            tag == "h1"
            and self._headed_depth is None
            and not self._open[-1].is_furniture
        ):
            self._headed_depth, self.lines.headed[:] = (
                len(self._open) - 1,
                [len(self.lines.texts)] * 2,
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._pop(tag)

    def _pop(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
            if self._headed_depth and len(self._open) < self._headed_depth:
                self._headed_depth = 0

    def _inside(self, tag: str, hints: frozenset[str]) -> _Element:
        _, area, is_prose, is_headline, is_link, is_boilerplate, is_suppressed = (
            self._open[-1]
        )
        markers = (hints & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
        # An article's own header contains its headline, so it isn't boilerplate.
        has_boilerplate_marker = "hidden" in hints or bool(
            markers - {"header"} if area else markers
        )
        if tag not in _BLOCK_TAGS:
            return self._open[-1]._replace(
                tag=tag,
                is_link=is_link or tag == "a",
                is_muted=is_suppressed or has_boilerplate_marker,
            )

        # A nested article is treated as a reader comment. The main element is content regardless of its ancestors.
        is_boilerplate = tag != "main" and (
            is_boilerplate or has_boilerplate_marker or (tag == "article" and area > 0)
        )
        is_article = tag == "article" or "articlebody" in hints
        is_region = tag == "main" or bool(hints & _REGION_KEYWORDS)
        if area <= 0 and (is_article or is_region):
            self._areas += 1
            area = self._areas if is_article else -self._areas
            is_prose = True
        elif not (is_article or is_region) and (hints or tag == "div"):
            is_prose = False
        return _Element(
            tag, area, is_prose, tag == "h1", is_link, is_boilerplate, is_suppressed
        )

    def _role(self, n_chars: int) -> LineRole:
        if self._holder.is_furniture:
            return LineRole.FURNITURE
        if self._holder.is_headline:
            return LineRole.HEADLINE
        if 2 * self._link_chars > n_chars and not (
            self._holder.is_prose and self._holder.area > 0
        ):
            return LineRole.LINKS
        return LineRole.PROSE if self._holder.is_prose else LineRole.TEXT


@lru_cache(maxsize=4096)
def _extract_attribute_hints(attributes: str) -> frozenset[str]:
    """Return the lowercase words in an element's class, id, role and itemprop, plus "hidden" if it isn't displayed."""
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            # Skip names such as "has-sidebar", which describe an element's context rather than the element itself.
            hints.update(
                re.findall(
                    r"[a-z]+",
                    re.sub(r"\b(?:has|with|no|tag|category)[-_]\S*", "", value),
                )
            )
        elif name == "hidden" or (
            name == "style" and re.search(r"display\s*:\s*none", value)
        ):
            hints.add("hidden")
    return frozenset(hints)
