"""Strip the markup from an HTML page, producing one line per text block.

Pages are often minified, truncated or badly nested, so lines are split on block tags rather than
source line breaks, and the parser accepts any input in linear time.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div main td".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_OTHER_BLOCK_TAGS = (
    """address body caption details dl fieldset figcaption figure form hgroup hr ol
    section summary table ul""".split()
)
_BLOCK_TAGS = frozenset(
    [
        *_CONTAINER_TAGS,
        *_PROSE_TAGS,
        *_ITEM_TAGS,
        *_BOILERPLATE_TAGS,
        *_OTHER_BLOCK_TAGS,
    ]
)

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Class prefixes that describe the page rather than the element, e.g. "has-sidebar", "tag-social".
_STATE_WORDS = frozenset("category has no tag with".split())
# Prefixes that mark a header as part of the article, e.g. "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MAX_CONTAINER_DEPTH = 64
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | <\Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Container:
    """A layout container and its line count. ``kind`` holds its tag name and class words."""

    kind: str
    standing: int
    lines: int = 0


@dataclass(slots=True)
class BoilerplateCandidate:
    """A form or an element with a boilerplate-like name, excluded unless it wraps the article."""

    name: str
    characters: int
    landmarks: int

    def wraps_article(self, total_characters: int) -> bool:
        """Check whether it contains an h1 or main element and is an article or most of the page."""
        is_large = 2 * self.characters > total_characters
        return self.landmarks > 0 and (is_large or self.name == "article")


@dataclass(slots=True)
class Element:
    """An open element and the state inherited from its ancestors.

    ``boxes`` lists the enclosing containers, outermost first. ``standing`` is the content level:
    2 inside an article, 1 inside the main content, otherwise 0.
    """

    name: str = ""
    block: str = ""
    boxes: tuple[Container, ...] = ()
    standing: int = 0
    link: bool = False
    unread: bool = False
    furniture: str = ""
    suspect: BoilerplateCandidate | None = None


@dataclass(slots=True)
class Line:
    """The text of one block and its number of link characters.

    ``place`` is the container path. A container holding only this line is represented by its kind,
    so individually wrapped paragraphs still share a path. ``furniture`` flags boilerplate.
    """

    text: str
    linked: int
    element: Element
    place: tuple[Container | str, ...] = ()
    furniture: bool = False

    @property
    def is_prose(self) -> bool:
        """Whether the block is a paragraph or heading, rather than an item or a bare container."""
        return self.element.block in _PROSE_TAGS


@functools.lru_cache(maxsize=256)
def _parse_attributes(name: str, attributes: str) -> tuple[str, int, bool, bool]:
    """Return the container kind, content level, boilerplate candidate flag and hidden flag."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = []
    for label in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        label_words = [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]
        if label_words[-1:] == ["header"] and label_words[0] in _ARTICLE_WORDS:
            words.append("title")
        elif _STATE_WORDS.isdisjoint(label_words[:-1]):
            words += label_words
    roles = (name, values.get("role"), values.get("itemprop"))
    content_level = (
        2 if "article" in roles or "articleBody" in roles else int("main" in roles)
    )
    has_boilerplate_name = name not in (
        "html",
        "body",
        "main",
        "h1",
    ) and not _BOILERPLATE_WORDS.isdisjoint(words)
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        " ".join([name, *words]),
        content_level,
        has_boilerplate_name or name == "form",
        is_hidden and name != "body",
    )


@dataclass
class _ParserState:
    stack: list[Element] = field(default_factory=lambda: [Element()])
    open_names: Counter = field(default_factory=Counter)
    lines: list[Line] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    characters: int = 0
    landmarks: int = 0
    after_break: bool = False

    def text(self, raw_text: str) -> None:
        element = self.stack[-1]
        if raw_text and not element.unread:
            self.pieces.append(_unescape(raw_text))
            self.after_break &= raw_text.isspace()
            if element.link:
                self.linked += len(" ".join(self.pieces[-1].split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(Line(text, self.linked, self.stack[-1]))
            self.characters += len(text)
            for container in self.stack[-1].boxes:
                container.lines += 1
        self.pieces, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            self.close("p")
        if name == "a" or (name in _ITEM_TAGS and self.stack[-1].block == name):
            self.close(name)
        if name == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            if self.after_break:
                self.end_line()
            self.text(" ")
            self.after_break = True
        if name in _VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        parent = self.stack[-1]
        kind, content_level, maybe_boilerplate, is_hidden = _parse_attributes(
            name, attributes
        )
        is_container = (
            name in _CONTAINER_TAGS and len(parent.boxes) < _MAX_CONTAINER_DEPTH
        )
        is_block = name in _BLOCK_TAGS
        element = Element(
            name=name,
            block=name if is_block else parent.block,
            boxes=(
                (*parent.boxes, Container(kind, content_level))
                if is_container
                else parent.boxes
            ),
            standing=max(content_level, parent.standing),
            link=parent.link or (name == "a" and "href" in attributes.lower()),
            unread=parent.unread
            or is_hidden
            or name in _IGNORED_TAGS
            or (maybe_boilerplate and not is_block),
            furniture=parent.furniture,
            suspect=parent.suspect,
        )
        if name in _BOILERPLATE_TAGS and parent.furniture in ("", "header"):
            element.furniture = name
        if maybe_boilerplate and is_block:
            element.suspect = BoilerplateCandidate(
                name, -self.characters, -self.landmarks
            )
        self.stack.append(element)
        self.open_names[name] += 1
        self.landmarks += name in ("h1", "main")

    def close(self, name: str) -> None:
        """Close the innermost element with this name, if any, and its unclosed descendants."""
        if name in _BLOCK_TAGS and (self.open_names[name] or name == "p"):
            self.end_line()
        if self.open_names[name]:
            while self.pop() != name:
                pass

    def pop(self) -> str:
        if self.stack[-1].name in _BLOCK_TAGS:
            self.end_line()
        element = self.stack.pop()
        self.open_names[element.name] -= 1
        if element.suspect is not self.stack[-1].suspect:
            element.suspect.characters += self.characters
            element.suspect.landmarks += self.landmarks
        return element.name


def _unescape(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Truncate numeric references: Python rejects thousands of digits, and no code point needs them.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))


def strip_markup(page: str) -> list[Line]:
    """Return the page's visible text blocks in order, with boilerplate flagged."""
    parser = _ParserState()
    position = int(page.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP_PATTERN.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.text(page[position:])
    parser.end_line()
    while len(parser.stack) > 1:
        parser.pop()

    for line in parser.lines:
        element, candidate = line.element, line.element.suspect
        line.place = tuple(
            container if container.lines > 1 else container.kind
            for container in element.boxes
        )
        is_boilerplate = candidate and not candidate.wraps_article(parser.characters)
        # An article's header also counts as boilerplate, except for its title.
        is_title = (
            element.standing
            and element.block == "h1"
            and element.furniture in ("", "header")
        )
        line.furniture = bool(element.furniture or is_boilerplate) and not is_title
    return parser.lines
