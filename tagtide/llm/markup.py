"""Parse a possibly malformed HTML page into nested elements and text blocks.

Each element and block gets a `token`: a hash of its label or text and its DOM path. The same tag or
sentence therefore gets different tokens at different paths, and the same token on every page
generated from one template. Time and memory are linear in the length of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# An element's role in a template: part of a slot's content (CONTENT), a slot (BOX), or a repeated
# container (TWIN), which is a slot only if most pages have it at the same position.
CONTENT, BOX, TWIN = range(3)

_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_NUMBERED_TAGS = _CONTAINER_TAGS | {"table", "tr"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _NUMBERED_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup legend "
        "li menu ol p pre summary th ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I | re.A)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}

# Tags, and keywords in role, class and id attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|hidden|id\b|itemprop|role|style", re.I)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes describe an element's context or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_ARTICLE_HEADER_PATTERN = re.compile(r"(?:article|entry|post|story)[-_]*header", re.I)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|advertisement)[^a-z]*", re.I
)
_WORD_BREAK_PATTERN = re.compile(r"[\s_-]+|(?<=[a-z]{3})(?=[A-Z])")
_SERIAL_CLASS = re.compile(r"[-_]\d{3,}")
_SERIAL_ID = re.compile(r"[-_]\d+")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{16})")

# Content score multipliers for text under a title, in an element marked up as the article, and in
# one of several repeated records.
_TITLED, _DECLARED, _IN_RECORD = 3.0, 3.0, 1 / 3
_MAX_EMPHASIS = 100.0
_BYLINE_CHARS = 60


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from `first` (inclusive) to `last` (exclusive)."""

    name: str
    label: str
    parent: "Element | None"
    first: int
    last: int = 0
    ordinal: int = 0
    is_article: bool = False
    is_main: bool = False
    in_content: bool = False
    has_children: bool = False
    has_title: bool = False
    holds_content: bool = False
    furniture: bool = False
    form: int = BOX
    among_twins: bool = False
    emphasis: float = 1.0
    path: int = 0
    token: int = 0

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.last <= self.last


@dataclass(eq=False)
class Block:
    """The decoded text between two block-level tags, with whitespace collapsed."""

    text: str
    n_linked: int
    element: Element
    place: int
    token: int = 0

    @property
    def weight(self) -> float:
        """The main-content score: weighted non-link text length, or zero for boilerplate."""
        n_unlinked = max(len(self.text) - self.n_linked, 0)
        return 0.0 if self.element.furniture else n_unlinked * self.element.emphasis


class Page(NamedTuple):
    """A parsed page. `elements[0]` is the root; `events` lists each element on open and close."""

    elements: list[Element]
    blocks: list[Block]
    events: list[Element | Block]


def parse_page(html: str) -> Page:
    """Parse HTML, closing open tags. Skip scripts, styles, comments, controls and hidden text."""
    parser, position = _PageParser(), 0
    while tag := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.groups("")
        name = name.lower()
        if closing:
            parser.end_tag(name)
        elif name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.start() if end_match else len(html)
        elif name:
            parser.start_tag(name, attributes)
    parser.add_text(html[position:])
    parser.close_down_to(0)
    _mark_boilerplate(parser.page)
    _extend_title_scope(parser.page)
    _assign_tokens(parser.page, parser.look_alikes)
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        root = Element("", "", None, 0)
        self.page = Page([root], [], [root])
        self.look_alikes: Counter[tuple[Element, str]] = Counter()
        self._open = [root]
        self._open_names = Counter[str]()
        self._pieces: list[str] = []
        self._n_linked = 0
        # A link or skipped region ends at its own end tag, or when its enclosing element closes.
        self._link_depth = self._muted_depth = self._muted_tags = 0
        self._muted_name = ""

    def add_text(self, text: str) -> None:
        if text and not self._muted_tags:
            if "&" in text:
                text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub(r"&#0\1", text))
            self._pieces.append(text)
            if self._link_depth:
                self._n_linked += len(" ".join(text.split()))

    def start_tag(self, name: str, raw_attrs: str) -> None:
        attributes = (
            _parse_attributes(raw_attrs)
            if raw_attrs and _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attrs)
            else {}
        )
        if name in _VOID_TAGS or (raw_attrs.endswith("/") and name in _NON_PROSE_TAGS):
            self._pieces.append(" " if name in ("br", "hr") else "")
            return
        if name in _BLOCK_TAGS:
            self._open_element(name, attributes)
        elif name == "a":
            self._link_depth = len(self._open) if "href" in raw_attrs.lower() else 0
        if self._muted_tags:
            self._muted_tags += name == self._muted_name
        elif name in _NON_PROSE_TAGS or (
            attributes and self._is_muted(name, attributes)
        ):
            self._muted_name, self._muted_tags, self._muted_depth = (
                name,
                1,
                len(self._open),
            )

    def end_tag(self, name: str) -> None:
        if self._muted_tags and name == self._muted_name:
            self._muted_tags -= 1
        if name == "a":
            self._link_depth = 0
        elif name in _BLOCK_TAGS:
            self._end_block()
            remaining = self._open_names[name] - 1
            while 0 <= remaining < self._open_names[name]:
                self.close_down_to(len(self._open) - 1)

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            element.last = len(self.page.blocks)
            self._open_names[element.name] -= 1
            self.page.events.append(element)
            if element.holds_content and element.parent:
                element.parent.holds_content = True
        if self._link_depth > depth:
            self._link_depth = 0
        if self._muted_depth > depth:
            self._muted_tags = 0

    def _is_muted(self, name: str, attributes: dict[str, str]) -> bool:
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        is_inline_outside_pre = name not in _BLOCK_TAGS and not self._open_names["pre"]
        return is_inline_outside_pre and bool(_find_boilerplate_keywords(attributes))

    def _open_element(self, name: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while self._open[-1].name == "p" or self._open[
            -1
        ].name in _IMPLIED_END_TAGS.get(name, ()):
            self.close_down_to(len(self._open) - 1)
        parent = self._open[-1]
        element = Element(
            name, _build_element_label(name, attributes), parent, len(self.page.blocks)
        )
        element.is_article = (
            name == "article" or attributes.get("itemprop") == "articleBody"
        )
        element.is_main = "main" in (name, attributes.get("role"))
        element.in_content = parent.in_content or element.is_article or element.is_main
        element.holds_content = element.is_main or name == "h1"
        keywords = (
            _find_boilerplate_keywords(attributes)
            if attributes and name not in HEADING_TAGS
            else set()
        )
        if name in _BOILERPLATE_TAGS:
            keywords.add(name)
        # A header inside the article holds its title, so it is not boilerplate.
        element.furniture = bool(
            keywords - {"header"} if element.in_content else keywords
        )
        element.ordinal = self.look_alikes[parent, element.label]
        self.look_alikes[parent, element.label] += 1
        parent.has_children = True
        parent.has_title |= name == "h1"
        self._open.append(element)
        self._open_names[name] += 1
        self.page.elements.append(element)
        self.page.events.append(element)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(text, self._n_linked, self._open[-1], len(self.page.blocks))
            self.page.blocks.append(block)
            self.page.events.append(block)
        self._pieces, self._n_linked = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _build_element_label(name: str, attributes: dict[str, str]) -> str:
    """Join the tag name with its classes (or its id if none), stripping page-specific numbers."""
    if not attributes:
        return name
    classes = _SERIAL_CLASS.sub(
        "", _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class", ""))
    ).split()
    return " ".join(
        [name, *(classes or _SERIAL_ID.sub("", attributes.get("id", "")).split())]
    )


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    values = " ".join(attributes.get(name, "") for name in ("role", "class", "id"))
    words = _WORD_BREAK_PATTERN.split(
        _ARTICLE_HEADER_PATTERN.sub("", _MODIFIER_CLASS_PATTERN.sub("", values))
    )
    return {word.lower().rstrip("0123456789") for word in words} & _BOILERPLATE_KEYWORDS


def _mark_boilerplate(page: Page) -> None:
    """Flag containers that start with a boilerplate heading, and propagate flags to descendants.

    Page wrappers are unflagged. A wrapper contains the title and much of the text, or is a form
    enclosing an entire page that has links.
    """
    prefix_sums = [
        0,
        *accumulate(max(len(block.text) - block.n_linked, 0) for block in page.blocks),
    ]
    has_links = any(block.n_linked for block in page.blocks)
    for element in page.elements[1:]:
        if (
            element.name in _CONTAINER_TAGS
            and element.first < element.last
            and not element.holds_content
        ):
            first_block = page.blocks[element.first]
            if (
                element is first_block.element.parent
                and _BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text)
            ):
                element.furniture |= first_block.element.name in HEADING_TAGS
        if element.furniture and element.holds_content and element.name != "header":
            element.furniture = (
                3 * (prefix_sums[element.last] - prefix_sums[element.first])
                < prefix_sums[-1]
            )
        if element.name == "form" and has_links and element.holds(page.elements[0]):
            element.furniture = False
        element.furniture |= element.parent.furniture


def _extend_title_scope(page: Page) -> None:
    """Extend `has_title` from a title's own container to the container of the next paragraph."""
    title_pending = False
    for block in page.blocks:
        element = block.element
        if element.furniture:
            continue
        if element.name == "h1":
            title_pending = not block.n_linked
        elif title_pending and (
            element.name == "p" or len(block.text) - block.n_linked > _BYLINE_CHARS
        ):
            is_container = element.name in _CONTAINER_TAGS and element.label != "div"
            (
                element if is_container or element.has_title else element.parent
            ).has_title = True
            title_pending = False


def _assign_tokens(page: Page, sibling_counts: Counter) -> None:
    """Assign tokens, distinguishing sibling containers with the same label by ordinal and count."""
    for element in page.elements[1:]:
        parent, label = element.parent, element.label
        count = sibling_counts[parent, label] if element.name in _NUMBERED_TAGS else 1
        element.path = _hash_token(label, parent.path)
        element.token = _hash_token(
            f"{label} {element.ordinal % count}/{count}", parent.token
        )
        # Containers with children but no class or id are more likely layout than repeated records.
        is_layout = label in ("div", "table", "td", "tr") and element.has_children
        is_repeated = count > 1 and not is_layout
        element.among_twins = parent.among_twins or is_repeated or element.name == "li"
        container_role = TWIN if element.among_twins else BOX
        element.form = container_role if element.name in _CONTAINER_TAGS else CONTENT
        multiplier = parent.emphasis * (_TITLED if element.has_title else 1)
        if (element.is_article or element.is_main) and not element.among_twins:
            multiplier *= _DECLARED
        if element.has_children and (is_repeated or element.name == "li"):
            multiplier *= _IN_RECORD
        element.emphasis = min(multiplier, _MAX_EMPHASIS)
    for block in page.blocks:
        block.token = _hash_token(block.text, block.element.path + 1)


def _hash_token(text: str, seed: int) -> int:
    """Return an even hash below 2**63. An element's token + 1 represents its end tag."""
    return xxh3_64_intdigest(text, seed) >> 2 << 1
