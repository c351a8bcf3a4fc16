"""Parsing of HTML into visible text lines, annotated with metadata from the markup."""

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Page zones, from least likely (FURNITURE, i.e. boilerplate) to most likely to be the main text.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


_INLINE_TAGS = _parse_names(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _parse_names(
    "audio canvas iframe noscript object script style svg template title video"
)
_BOILERPLATE_TAGS = _parse_names(
    "aside button dialog footer label menu nav select textarea"
)
_CONTAINER_TAGS = _parse_names("article body div main section td")
_WRAPPER_TAGS = _parse_names("body html main")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _parse_names(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe"
)
# An <article> with one of these names is content, even if it also has a boilerplate keyword.
_CONTENT_NAMES = _parse_names("content entry main post story")
# Names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A text block. ``signature`` hashes its text and tag path; ``box`` is its container's id.

    On the first line of a *panel*, ``panel`` holds the panel's line count. A panel is a multi-line
    container that does not include the page title and is not one of a series of similar sections.
    """

    text: str
    signature: int
    zone: int
    box: int
    panel: int = 0


class _ElementStart(NamedTuple):
    """An element's number and class, plus the line, character and title counts at its start."""

    number: int
    name: str | None
    lines: int
    characters: int
    titles: int


class _Element(NamedTuple):
    tag: str
    path: int
    zone: int
    box: int
    unseen: bool
    start: _ElementStart | None = None


def parse_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Some sites wrap the whole page in a form, or in a layout element named after its sidebar. An
    element that contains the title and most of the text is treated as a wrapper rather than
    boilerplate, and the page is then parsed again.
    """
    parser = _LineParser()
    lines = parser.read(html)
    wrappers = parser.wrappers()
    return _LineParser(wrappers).read(html) if wrappers else lines


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    if tag == "article" and not _CONTENT_NAMES.isdisjoint(names.split()):
        return False
    tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _classify_zone(tag: str, is_boilerplate: bool, parent_zone: int) -> int:
    if tag in _WRAPPER_TAGS:
        return max(parent_zone, MAIN) if tag == "main" else parent_zone
    is_page_header = tag == "header" and parent_zone < MAIN
    if (
        parent_zone == FURNITURE
        or is_boilerplate
        or is_page_header
        or tag in _BOILERPLATE_TAGS
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone


class _LineParser(HTMLParser):
    """HTML parser that tracks a stack of open blocks and tolerates missing or stray end tags."""

    def __init__(self, wrappers: Collection[int] = ()):
        super().__init__()
        self._wrappers = wrappers
        self._lines: list[Line] = []
        self._stack = [_Element("", 0, PLAIN, 0, False)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._n_boxes = self._n_characters = self._n_titles = 0
        self._in_link = self._has_unlinked_text = False
        self._paths: list[int] = []
        # First line index -> innermost container's layout key and line count (0 if it has a title).
        self._panels: dict[int, tuple[tuple, int]] = {}
        # Element number -> character count, for boilerplate elements that contain a title.
        self._titled_furniture: dict[int, int] = {}

    def read(self, html: str) -> list[Line]:
        """Parse a complete page and return its lines."""
        self.feed(html)
        self.close()
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        layout_counts = Counter(layout_key for layout_key, _ in self._panels.values())
        for first_line, (layout_key, n_lines) in self._panels.items():
            if layout_counts[layout_key] == 1:
                self._lines[first_line] = self._lines[first_line]._replace(
                    panel=n_lines
                )
        return self._lines

    def wrappers(self) -> set[int]:
        """Return the numbers of boilerplate elements that contain a title and most of the text."""
        sizes = self._titled_furniture.items()
        return {number for number, size in sizes if 2 * size > self._n_characters}

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        has_boilerplate_name = bool(attrs) and _has_boilerplate_name(tag, attributes)
        hidden = bool(attrs) and tag not in _WRAPPER_TAGS and _is_hidden(attributes)
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _INLINE_TAGS:
            # Drop inline boilerplate without splitting the line.
            if tag not in _VOID_TAGS and (
                has_boilerplate_name or hidden or self._open[tag]
            ):
                self._push(self._stack[-1]._replace(tag=tag, unseen=True))
            return
        self._end_line()
        if tag in _VOID_TAGS:
            return
        while tag not in _NON_TEXT_TAGS and self._stack[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        parent = self._stack[-1]
        self._n_boxes += 1
        start_counts = len(self._lines), self._n_characters, self._n_titles
        is_boilerplate = (
            has_boilerplate_name or tag == "form"
        ) and self._n_boxes not in self._wrappers
        self._push(
            _Element(
                tag,
                path=xxhash.xxh3_64_intdigest(tag, parent.path),
                zone=_classify_zone(tag, is_boilerplate, parent.zone),
                box=self._n_boxes if tag in _CONTAINER_TAGS else parent.box,
                unseen=parent.unseen or hidden or tag in _NON_TEXT_TAGS,
                start=_ElementStart(
                    self._n_boxes, attributes.get("class"), *start_counts
                ),
            )
        )

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if self._open[tag]:
            if tag not in _INLINE_TAGS:
                self._end_line()
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._has_unlinked_text |= not self._in_link and bool(
                data.strip(" \t\r\n|/>·•»")
            )

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _end_line(self) -> None:
        """Flush the current line. A link-only line outside an article is treated as a menu."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._stack[-1]
            is_menu = not self._has_unlinked_text and block.zone != ARTICLE
            signature = xxhash.xxh3_64_intdigest(text, block.path) >> 1
            zone = FURNITURE if is_menu else block.zone
            self._lines.append(Line(text, signature, zone, block.box))
            self._paths.append(block.path)
            self._n_characters += len(text)
            self._n_titles += block.tag == "h1"
        self._pieces, self._has_unlinked_text = [], False

    def _push(self, element: _Element) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag in _CONTAINER_TAGS or element.tag == "form":
            self._measure(element, self._stack[-1])
        return element.tag

    def _measure(self, element: _Element, parent: _Element) -> None:
        start = element.start
        n_lines = len(self._lines) - start.lines
        has_title = self._n_titles > start.titles
        if n_lines > 1:
            layout_key = parent.box, start.name, self._paths[start.lines]
            self._panels.setdefault(
                start.lines, (layout_key, 0 if has_title else n_lines)
            )
            if has_title and element.zone == FURNITURE:
                self._titled_furniture[start.number] = (
                    self._n_characters - start.characters
                )
