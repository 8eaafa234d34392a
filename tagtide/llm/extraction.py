"""Extract the main text of web pages from the article slot of their host's template.

The article slot is the one with the most prose across all of the host's pages, so a short article
is still found next to long comments or adverts, regardless of element names. Template boilerplate
and the slots around the article are excluded.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from tagtide.llm.batches import get_chunk_texts, with_computed_columns
from tagtide.llm.columns import temp_column_name
from tagtide.llm.markup import BOX, HEADING_TAGS, Block, Element, Page, parse_page
from tagtide.llm.templates import (
    FIXED_WEIGHT,
    CONFIDENT_SUPPORT,
    MAJORITY_SHARE,
    infer_templates,
    structs_to_tuples,
)
from tagtide.llm.url_filter import url_host
from tagtide.session import broadcast_if_small

# Evidence from a single page is discounted by this factor relative to the host's mean.
_UNCERTAINTY_FACTOR = 3
# Content with a link density above this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.6


class _TemplateEntry(NamedTuple):
    has_own_tag: bool = False
    support: int = 0
    share: float = 0.0
    is_slot: bool = False
    weight: float = 0.0

    @property
    def is_usual(self) -> bool:
        return self.share > MAJORITY_SHARE


_EMPTY_ENTRY = _TemplateEntry()


class _Template(dict):
    """One host's template entries, keyed by token. Unknown tokens map to an empty entry."""

    def __init__(self, entries: pa.ListScalar) -> None:
        super().__init__(
            (token, _TemplateEntry(*fields))
            for token, *fields in structs_to_tuples(entries)
        )
        self.heaviest = max(
            (entry.weight for entry in self.values() if entry.is_usual), default=0
        )

    def __missing__(self, token: int) -> _TemplateEntry:
        return _EMPTY_ENTRY


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace `html` with `text`: the article's blocks in page order, joined by single spaces.

    `templates` is the output of `infer_templates` and is inferred from `pages` by default. It is
    joined on host, and broadcast if its measured size is small enough. A page with no matching
    template, such as a host's only page or one without a URL, is scored on its own slots alone.

    Character references are decoded. Null or empty pages and pages without an article yield an
    empty string; duplicate rows yield the same text. Pages are never truncated: run time is linear
    in page length, and task memory is on the order of a hundred bytes per tag.
    """
    if templates is None:
        templates = infer_templates(pages, url=url, html=html)
    host_col = temp_column_name()
    entries_col = temp_column_name()
    entries_agg = collect_list(struct("token", *_TemplateEntry._fields)).alias(
        entries_col
    )
    host_templates = broadcast_if_small(
        templates.groupBy(col("host").alias(host_col)).agg(entries_agg)
    )
    joined = pages.join(host_templates, url_host(url) == col(host_col), "left")
    extra_inputs = {"host": col(host_col), "template": col(entries_col)}
    extracted = with_computed_columns(
        joined, html, "text string", _extract_chunk_text, **extra_inputs
    )
    return extracted.drop(host_col, entries_col, *({html} - {"text"}))


def _extract_chunk_text(chunk: pa.StructArray) -> dict:
    templates: dict[str | None, _Template] = {}
    texts = []
    template_entries = chunk.field("template")
    for row, (host, html) in enumerate(
        zip(chunk.field("host").to_pylist(), get_chunk_texts(chunk))
    ):
        if host not in templates:
            templates[host] = _Template(template_entries[row])
        blocks = _TemplateAlignment(
            parse_page(html.decode(errors="replace")), templates[host]
        ).article()
        texts.append(" ".join(block.text for block in blocks))
    return {"text": texts}


class _TemplateAlignment:
    """A parsed page aligned with its host's template."""

    def __init__(self, page: Page, template: _Template) -> None:
        self.template = template
        self.elements = [element for element in page.elements if not element.furniture]
        self.blocks = [block for block in page.blocks if not block.element.furniture]
        self.slot_of: dict[Element, Element] = {}
        for element in self.elements:
            is_slot = element.form == BOX or template[element.token].is_slot
            self.slot_of[element] = element if is_slot else self.slot_of[element.parent]

    def article(self) -> list[Block]:
        main_slot = self._main_slot()
        if main_slot is None:
            return []
        # If the page explicitly marks up its article, trust that element's boundaries.
        article_root = self._declared_article(main_slot)
        sections = {main_slot} | {
            e for e in self.elements if _is_article_continuation(e, main_slot)
        }
        region = self._blocks_under({article_root} if article_root else sections)
        boilerplate = self._fixed_text(region, main_slot, article_root)
        content = [block for block in region if block not in boilerplate]
        section_blocks = [
            block for block in content if self.slot_of[block.element] in sections
        ]
        prose = [
            block for block in section_blocks if not _is_menu([block])
        ] or section_blocks
        if all(block.element.name in HEADING_TAGS for block in prose):
            return content
        heading = self._heading(prose[0])
        span = range((heading or prose)[0].place, prose[-1].place + 1)
        excluded = set(
            self._blocks_under(
                self._side_slots(sections, boilerplate, span, article_root)
            )
        )
        selected = [block for block in content if block not in excluded]
        if article_root is None:
            selected = [
                block
                for block in selected
                if block.place in span or self._adjoins(block)
            ]
        return sorted({*heading, *selected}, key=lambda block: block.place)

    def _main_slot(self) -> Element | None:
        page_weights: Counter[Element] = Counter()
        for block in self.blocks:
            factor = FIXED_WEIGHT if block.token in self.template else 1
            page_weights[self.slot_of[block.element]] += block.weight * factor

        def score_slot(slot: Element) -> float:
            entry = self.template[slot.token]
            is_outweighed = entry.is_usual and entry.weight < self.template.heaviest
            if entry.weight and not is_outweighed:
                return entry.weight
            return page_weights[slot] / _UNCERTAINTY_FACTOR - entry.weight

        best = max(dict.fromkeys(self.slot_of.values()), key=score_slot)
        return best if score_slot(best) > 0 else None

    def _declared_article(self, main_slot: Element) -> Element | None:
        element = main_slot
        while element is not None and not element.is_article:
            element = element.parent
        return element

    def _blocks_under(self, elements: set[Element]) -> list[Block]:
        subtree = set(elements)
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
        return [block for block in self.blocks if block.element in subtree]

    def _fixed_text(
        self, region: list[Block], main_slot: Element, article_root: Element | None
    ) -> set:
        """Return the template's boilerplate blocks, excluding passages that articles just share."""

        def is_boilerplate(block: Block) -> bool:
            entry = self.template[block.token]
            if article_root is not None:
                return entry.has_own_tag and block.element.name != "h1"
            is_confident = (
                entry.support >= CONFIDENT_SUPPORT or main_slot.parent is None
            )
            return entry.has_own_tag or (entry.is_usual and is_confident)

        boilerplate = set(filter(is_boilerplate, region))
        # Apparent boilerplate that dominates the slot is really a heavily duplicated article.
        outweighs_host = (
            sum(block.weight for block in boilerplate)
            > self.template[main_slot.token].weight
        )
        outweighs_page = _UNCERTAINTY_FACTOR * (
            _total_text_length(region) - _total_text_length(boilerplate)
        ) < _total_text_length(region)
        return set() if outweighs_host and outweighs_page else boilerplate

    def _heading(self, first_block: Block) -> list[Block]:
        """Return the title preceding `first_block` and any lead text in the title's slot."""
        preceding = [
            block
            for block in self.blocks
            if block.place <= first_block.place
            and block.token not in self.template
            and not _is_menu([block])
        ]
        title = next(
            (block for block in reversed(preceding) if block.element.name == "h1"), None
        )
        if title is None:
            adjacent = [
                block for block in preceding if block.place == first_block.place - 1
            ]
            return [block for block in adjacent if block.element.name in HEADING_TAGS]
        slot = self.slot_of[title.element]
        return [
            b
            for b in preceding
            if b.place >= title.place and self.slot_of[b.element] is slot
        ]

    def _side_slots(
        self,
        sections: set[Element],
        boilerplate: set[Block],
        span: range,
        article_root: Element | None,
    ) -> set[Element]:
        """Return slots that are menus, contain boilerplate, or usually lie outside the article."""
        blocks_by_slot: dict[Element, list[Block]] = {}
        for block in self.blocks:
            blocks_by_slot.setdefault(self.slot_of[block.element], []).append(block)
        first_section = min(sections, key=lambda section: section.first)

        def is_side_slot(slot: Element) -> bool:
            if (
                slot in sections
                or slot is article_root
                or slot.name == "td"
                or slot.holds(first_section)
            ):
                return False
            is_outside = slot.last <= span.start or slot.first >= span.stop
            is_common = self.template[slot.token].is_usual
            has_boilerplate = not boilerplate.isdisjoint(blocks_by_slot.get(slot, ()))
            return (
                (is_outside and is_common)
                or has_boilerplate
                or _is_menu(blocks_by_slot.get(slot, []))
            )

        return set(filter(is_side_slot, set(self.slot_of.values())))

    def _adjoins(self, block: Block) -> bool:
        """Return whether a block outside the article body is its title or part of its table."""
        in_table = self.slot_of[block.element].name == "td" and not _is_menu([block])
        return in_table or block.element.name == "h1"


def _is_article_continuation(element: Element, main_slot: Element) -> bool:
    """Return whether an element continues the article, for example after an advert."""
    return (
        element.parent is main_slot.parent
        and element.label == main_slot.label not in ("div", "td")
    )


def _total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _is_menu(blocks: list[Block]) -> bool:
    return sum(
        block.n_linked for block in blocks
    ) > _MENU_LINK_DENSITY * _total_text_length(blocks)
