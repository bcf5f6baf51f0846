"""Union-free regular expressions over HTML token streams, inferred by alignment (after Crescenzi et al., 2001).

An expression is a sequence of terms. A term is either a text slot or an element (a start tag, an expression
and an end tag). Terms can be optional or repeated, and adjacent terms can form a repeated group. There is no
alternation, so every mismatch between two streams is resolved in one of these ways.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter

TEXT_LABEL = "#text"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Label prefix for standalone paragraphs. Each gets its own slot, so it can be detected as template text.
STANDALONE_PARAGRAPH_LABEL = "p.#"

# Text with more than this fraction of its characters inside links is treated as a link list.
LINK_DENSITY_THRESHOLD = 0.6

# Tags that hold article text, and the child tags that indicate an element is used for layout instead.
_PROSE_TAGS = HEADINGS.union(
    "p pre blockquote address figure figcaption ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
_LAYOUT_CHILDREN = {"li": HEADINGS, "td": HEADINGS | {"p"}}


@dataclass(eq=False)
class Term:
    """One term of an expression.

    Attributes:
        label: ``TEXT_LABEL``, or a tag name followed by its dot-separated classes.
        children: The expression between an element's tags.
        members: For a slot, the indices of the text fragments aligned with it.
        optional: Whether the term may be missing.
        repeated: Whether the term may occur several times.
        tied: Whether the term is in the same repeated group as the previous term.
        is_prose: Whether the term is text or text markup, as opposed to layout.
        signature: A hash of the label and inner structure, equal for occurrences of the same term.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    members: list[int] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    tied: bool = False
    is_prose: bool = True
    signature: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def slots(self) -> list[Term]:
        return [term for term in self.walk() if term.label == TEXT_LABEL]

    def describe(self) -> None:
        """Derive ``is_prose`` and ``signature`` from the children. Prose structure varies, so it is not hashed."""
        tag = self.tag
        self.is_prose = tag in _PROSE_TAGS and all(
            child.is_prose for child in self.children
        )
        if self.is_prose and tag in _LAYOUT_CHILDREN:
            self.is_prose = _LAYOUT_CHILDREN[tag].isdisjoint(
                child.tag for child in self.children
            )
        self.signature = hash(
            (
                self.label,
                *(
                    ()
                    if self.is_prose
                    else (child.signature for child in self.children)
                ),
            )
        )

    def dump(self) -> list:
        """Serialize the term to nested lists, omitting ``members``."""
        return [
            self.label,
            self.optional + 2 * self.repeated + 4 * self.tied,
            *map(Term.dump, self.children),
        ]

    @classmethod
    def load(cls, serialized: Sequence) -> Term:
        label, flags, *children = serialized
        term = cls(
            label,
            list(map(cls.load, children)),
            [],
            bool(flags & 1),
            bool(flags & 2),
            bool(flags & 4),
        )
        if label != TEXT_LABEL:
            term.describe()
        return term


def render(terms: Sequence[Term]) -> str:
    """Format an expression in regex notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
    groups: list[list[str]] = []
    for term in terms:
        text = (
            TEXT_LABEL
            if term.label == TEXT_LABEL
            else f"<{term.label}>{render(term.children)}</{term.tag}>"
        )
        if term.optional or term.repeated:
            text = (
                f"({text}){'?' if not term.repeated else '*' if term.optional else '+'}"
            )
        if term.tied:
            groups[-1].append(text)
        else:
            groups.append([text])
    return "".join(
        group[0] if len(group) == 1 else f"({''.join(group)})+" for group in groups
    )


def fold_repeats(terms: list[Term]) -> list[Term]:
    """Collapse recurring terms from one page into repeated terms, grouped with any terms in between."""
    folded = []
    index_by_signature = {}
    prev_index = -1
    repeat_ranges = set()
    for term in terms:
        index = index_by_signature.setdefault(term.signature, len(folded))
        if index == len(folded):
            folded.append(term)
        else:
            merge_into_wrapper(folded[index], term)
            folded[index].repeated = True
        if index < prev_index:
            repeat_ranges.add((index, prev_index))
        prev_index = index
    _group_repeats(folded, repeat_ranges)
    return folded


def merge_into_wrapper(wrapper: Term, sample: Term) -> None:
    """Generalize ``wrapper`` in place to also match ``sample``. The sample is consumed and must not be reused."""
    wrapper.members += sample.members
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.is_prose &= sample.is_prose
    if not sample.children and not wrapper.children:
        return
    merged = []
    repeat_ranges = set()
    last_index = [0, 0]
    for index, pair in enumerate(_align(wrapper.children, sample.children)):
        for side, term in enumerate(pair):
            if term and term.tied:
                repeat_ranges.add((last_index[side], index))
            if term:
                last_index[side] = index
        merged.append(pair[0] or pair[1])
        if all(pair):
            merge_into_wrapper(*pair)
        else:
            merged[-1].optional = True
    _group_repeats(merged, repeat_ranges)
    wrapper.children = merged


def _group_repeats(terms: list[Term], repeat_ranges: set[tuple[int, int]]) -> None:
    """Mark each inclusive ``(first, last)`` index range as a repeated group, merging overlapping ranges."""
    max_end = 0
    for first, last in sorted(repeat_ranges):
        terms[first].optional = True
        for term in terms[max(first, max_end) + 1 : last + 1]:
            term.optional = term.tied = True
        max_end = max(max_end, last)


def _align(
    left: list[Term], right: list[Term], keys: Sequence[str] = ("signature", "label")
) -> list[tuple]:
    """Align two term sequences by signature, then by label. Unmatched terms are paired with ``None``."""
    if [term.label for term in left] == [term.label for term in right]:
        return list(zip(left, right))
    if not (keys and left and right):
        return [(term, None) for term in left] + [(None, term) for term in right]
    key = attrgetter(keys[0])
    pairs = []
    left_end = 0
    right_end = 0
    matcher = SequenceMatcher(None, list(map(key, left)), list(map(key, right)))
    for left_start, right_start, size in matcher.get_matching_blocks():
        pairs += _align(
            left[left_end:left_start], right[right_end:right_start], keys[1:]
        )
        left_end = left_start + size
        right_end = right_start + size
        pairs += zip(left[left_start:left_end], right[right_start:right_end])
    return pairs
