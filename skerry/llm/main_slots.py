"""Select the text slots of a wrapper that contain the main content.

A slot with identical text across different pages is template text. Among the remaining slots, the article
*body* is the element that directly contains the most non-link prose across all pages, and the article is the
region around it. Elements marked as boilerplate by tag or name are excluded. Only if that leaves the wrapper
with no candidate body are ambiguous elements, such as a page-wide form, searched as containers (``frames``).
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

from skerry.llm.furniture import BOILERPLATE_TAGS, BOILERPLATE_WORDS, names_furniture
from skerry.llm.wrappers import (
    HEADINGS,
    LINK_DENSITY_THRESHOLD,
    STANDALONE_PARAGRAPH_LABEL,
    TEXT_LABEL,
    Term,
)

_LIST_TAGS = ("ul", "ol", "dl")

_ARTICLE_MARKUP_BONUS = 8
_HEADLINE_BONUS = 4
_REPEAT_PENALTY = 4
_TEMPLATE_WEIGHT = 0.05


class SlotStats(NamedTuple):
    """Statistics for one slot, aggregated over all pages with the same shape.

    Attributes:
        shape: Shape ID.
        chars: Total number of characters in the slot.
        link_chars: Number of those characters that are inside links.
        longest_chars: Length of the slot's longest block, summed over pages.
        texts: Minimum and maximum hash of the slot's text; equal if the text is constant.
        longest: Minimum and maximum hash of the slot's longest block.
        pages: Minimum and maximum hash of the whole page.
    """

    shape: int
    chars: int
    link_chars: int
    longest_chars: int
    texts: Sequence[int]
    longest: Sequence[int]
    pages: Sequence[int]


def select_main_content(wrapper: Term, slot_stats: Sequence[SlotStats]) -> set[int]:
    """Return the wrapper's slot members that contain article text, as indices into ``slot_stats``.

    A site may have several layouts, so each shape uses the highest-scoring region in which it has text.
    """
    scorer, selected, pending_shapes = (
        _ContentScorer(slot_stats),
        set(),
        {row.shape for row in slot_stats},
    )
    if not (candidates := list(scorer.bodies([wrapper]))):
        scorer = _ContentScorer(
            slot_stats, frames=set(filter(_may_be_article_container, wrapper.walk()))
        )
        candidates = list(scorer.bodies([wrapper]))
    for _, path in sorted(candidates, key=lambda candidate: -candidate[0]):
        members = [member for slot in scorer.region(path) for member in slot.members]
        selected.update(
            member for member in members if slot_stats[member].shape in pending_shapes
        )
        pending_shapes.difference_update(slot_stats[member].shape for member in members)
        if not pending_shapes:
            break
    return selected


class _ContentScorer:
    """Scores and classifies elements using slot statistics. A ``path`` lists the nodes from the root to an element."""

    def __init__(self, slot_stats: Sequence[SlotStats], frames: Container[Term] = ()):
        self._evidence, self._frames = slot_stats, frames

    def bodies(self, path: list[Term]) -> Iterator[tuple[float, list[Term]]]:
        """Yield the score and path of each candidate article body in the subtree rooted at ``path[-1]``."""
        children = [
            child
            for child in path[-1].children
            if child in self._frames or not _is_boilerplate(child)
        ]
        has_markup = any(map(_has_article_markup, path))
        has_headline = any(term.tag == "h1" for term in children)
        template_weight = _TEMPLATE_WEIGHT if has_markup or has_headline else 0
        score = 0.0
        for child in children:
            if not _is_paragraph(child):
                yield from self.bodies([*path, child])
                continue
            for slot in child.slots():
                chars, link_chars = self._sizes([slot])
                score += template_weight * chars + max(
                    0, chars - self._template_chars(slot) - 2 * link_chars
                )
        score *= _ARTICLE_MARKUP_BONUS**has_markup * _HEADLINE_BONUS**has_headline
        if score:
            yield score / _REPEAT_PENALTY ** any(
                term.repeated and term.tag != "section" for term in path
            ), path

    def region(self, path: list[Term]) -> Iterator[Term]:
        """Yield the slots of the article whose body is ``path[-1]``."""
        article_depths = [
            depth for depth, term in enumerate(path) if term.tag == "article"
        ]
        depth = article_depths[-1] if article_depths else len(path) - 1
        while (
            depth and not article_depths and _is_section(path[depth], path[depth - 1])
        ):
            depth -= 1
        yield from self._content(path[depth].children, path)

        # The headline and lead paragraph may precede the region, so check up to two levels of earlier siblings.
        for level in range(depth, max(depth - 2, 0), -1):
            if _has_headline(path[level]):
                return
            siblings = path[level - 1].children
            preceding = siblings[: siblings.index(path[level])]
            preceding = [
                term
                for term in preceding
                if not _is_boilerplate(term) or level > 1 and "header" in term.label
            ]
            if title_indices := [
                index for index, term in enumerate(preceding) if self._is_title(term)
            ]:
                title, *after_title = preceding[title_indices[-1] :]
                yield from self._content([title, *filter(_is_lead, after_title)], path)
                return

    def _content(self, terms: list[Term], path: list[Term]) -> Iterator[Term]:
        content_mask = [
            term in path or not (_is_boilerplate(term) or self._is_clutter(term, path))
            for term in terms
        ]
        for term, is_content, next_is_content in zip(
            terms, content_mask, [*content_mask[1:], False]
        ):
            if term.label == TEXT_LABEL:
                yield term
            elif (
                term.tag in HEADINGS
                and not next_is_content
                and self._is_fixture(term, path)
            ):
                continue
            elif is_content:
                yield from self._content(term.children, path)
            elif "header" in term.label:
                yield from (
                    slot
                    for descendant in term.walk()
                    if descendant.tag in HEADINGS
                    for slot in descendant.slots()
                )

    def _is_clutter(self, element: Term, path: list[Term]) -> bool:
        """Return whether an element not marked as boilerplate is template text, link-heavy, or a list of records."""
        if element.label.startswith(STANDALONE_PARAGRAPH_LABEL):
            return self._is_fixture(element, path)
        if (
            element.tag in HEADINGS
            or element.is_prose
            and element.label == element.tag
            and element.tag not in _LIST_TAGS
        ):
            return (
                element.tag == "p"
                and element not in path[-1].walk()
                and self._is_fixture(element, path)
            )
        varying_slots = [
            slot for slot in element.slots() if not self._is_template(slot)
        ]
        chars, link_chars = self._sizes(varying_slots or element.slots())
        if link_chars > LINK_DENSITY_THRESHOLD * chars and not _has_headline(element):
            return True
        if element.label not in _LIST_TAGS and self._is_fixture(element, path):
            return True
        return any(
            _is_record(term) and term.signature != path[-1].signature
            for term in element.walk()
        )

    def _is_fixture(self, element: Term, path: list[Term]) -> bool:
        """Return whether an element's text is constant across pages while the article body varies."""
        return all(map(self._is_template, element.slots())) and not all(
            map(self._is_template, path[-1].slots())
        )

    def _is_title(self, element: Term) -> bool:
        headlines = [
            term
            for term in element.walk()
            if term.tag == "h1" or term is element and term.tag == "h2"
        ]
        return any(
            not self._is_template(slot) for term in headlines for slot in term.slots()
        )

    def _is_template(self, slot: Term) -> bool:
        return self._template_chars(slot) == self._sizes([slot])[0]

    def _template_chars(self, slot: Term) -> int:
        """Count the slot's characters that are constant across its pages. Return 0 if all pages are identical."""
        rows = [self._evidence[member] for member in slot.members]
        if len({digest for row in rows for digest in row.pages}) == 1:
            return 0
        if len({digest for row in rows for digest in row.texts}) == 1:
            return sum(row.chars for row in rows)
        if len({digest for row in rows for digest in row.longest}) == 1:
            return sum(row.longest_chars for row in rows)
        return 0

    def _sizes(self, slots: list[Term]) -> tuple[int, int]:
        rows = [self._evidence[member] for slot in slots for member in slot.members]
        return sum(row.chars for row in rows), sum(row.link_chars for row in rows)


def _is_boilerplate(element: Term) -> bool:
    names = element.label.split(".")
    if element.tag in BOILERPLATE_TAGS or "hidden" in names:
        return True
    if element.tag == "h1" or not any(map(names_furniture, names)):
        return False
    # A form, or a container with a name like content-sidebar-wrap, may wrap the whole page.
    tags = {term.tag for term in element.walk()}
    return not ("main" in tags or {"h1", "p"} <= tags)


def _may_be_article_container(element: Term) -> bool:
    """Check for a form or ambiguously named element (e.g. ``post comments-open``) with an ``h2`` and paragraphs."""
    tag, *names = element.label.split(".")
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in names
        or not BOILERPLATE_WORDS.isdisjoint(names)
    ):
        return False
    is_ambiguous = tag == "form" or len(set(map(names_furniture, names))) > 1
    return is_ambiguous and {"h2", "p"} <= {term.tag for term in element.walk()}


def _has_article_markup(element: Term) -> bool:
    return not {"article", "main"}.isdisjoint(element.label.split("."))


def _has_headline(element: Term) -> bool:
    return any(term.tag == "h1" for term in element.walk())


def _is_paragraph(element: Term) -> bool:
    """Return whether an element is prose, or is repeated and contains only text."""
    return (
        element.is_prose
        or element.repeated
        and all(child.label == TEXT_LABEL for child in element.children)
    )


def _is_lead(element: Term) -> bool:
    """Return whether an element is prose or contains only paragraphs."""
    return element.is_prose or all(child.tag == "p" for child in element.children)


def _is_section(element: Term, parent: Term) -> bool:
    """Return whether an element is one of several similar siblings, and so holds only part of the article."""
    same_label_count = sum(child.label == element.label for child in parent.children)
    is_named = element.label != element.tag or element.tag == "section"
    return (
        element.repeated
        or same_label_count > 1
        and is_named
        and not _has_headline(element)
    )


def _is_record(element: Term) -> bool:
    """Return whether an element is a repeated container with several fields, such as a user comment or teaser."""
    is_container = element.tag in ("div", "li", "article") and not element.is_prose
    return (
        is_container
        and element.repeated
        and len(element.slots()) > 1
        and element.children[0].tag not in ("h1", "h2")
    )
