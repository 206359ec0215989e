"""Prune boilerplate subtrees from a page, using per-element importance scores from the site style tree.

Entropy cannot detect boilerplate that differs on every page, such as comments and rotating ads, and gives no signal on
a single-page site. Importance scores are therefore weighted by each element's position in the page's own markup.
"""

from collections import defaultdict
from typing import NamedTuple

from txnsentry.llm.html_outline import HEADINGS, PROSE_TAGS, Element, Outline

# Text weights by location: article prose, text outside the article, and elements marked as boilerplate.
_IN_PROSE = 3.0
_ELSEWHERE = 0.3
_IN_FURNITURE = 0.1
# For pages with no declared article: the length at which text adjacent to the inferred main region gets full weight,
# and the score multiplier for the title's container when inferring that region.
_FULL_WEIGHT_CHARS, _TITLE_BONUS = 250, 4
# Fraction of a subtree's importance that comes from layout variation rather than from its text.
_PRESENTATION_WEIGHT = 0.2
# Minimum content importance when selecting the core, so that a page with only invariant text still has a core.
_EPSILON = 0.001
# Tags that can wrap a user comment, tags that can contain its byline, and the maximum byline length.
_POST_TAGS = frozenset("blockquote div li section".split())
_BYLINE_TAGS = _POST_TAGS | frozenset("address footer header p".split())
_BYLINE_CHARS = 60


class NodeImportance(NamedTuple):
    """Statistics for a style tree node: its distinct page count, and its layout and text variation (0 to 1)."""

    n_pages: int
    presentation: float
    content: float

    def tempered(self, score: float) -> float:
        """Smooth a score for small samples by always counting the first page as novel."""
        return (1 + (self.n_pages - 1) * score) / self.n_pages


def prune_page(page: Outline, nodes: list[NodeImportance], threshold: float) -> str:
    """Return the text blocks left after pruning, joined by spaces. ``nodes`` has one entry per element.

    The *core* is the element with the most important text. A subtree that does not contain it is pruned if its
    composite importance is below ``threshold`` times the core's; the same cutoff applies to an element's own text.
    Within the article, a table is kept or dropped as a whole, and a heading along with the content it introduces.
    """
    elements = page.elements
    content_importance = [node.tempered(node.content) for node in nodes]
    in_boilerplate = _flag_boilerplate(elements)
    if comments := _find_unmarked_comments(
        page, _content_scores(elements, nodes, in_boilerplate)
    ):
        in_boilerplate = _propagate_flags(
            elements,
            [flag or idx in comments for idx, flag in enumerate(in_boilerplate)],
        )
    scores = _content_scores(elements, nodes, in_boilerplate)
    region, is_declared = _find_main_region(elements, scores)
    in_region = _propagate_flags(
        elements,
        [
            _is_region_continuation(elements, idx, region)
            for idx in range(len(elements))
        ],
    )
    core = max(range(len(elements)), key=lambda idx: scores[idx] * in_region[idx])
    if not scores[core] or not (is_declared or nodes[core].content):
        return ""

    is_adjacent = (
        [False] * len(elements) if is_declared else _flag_adjacent(elements, region)
    )
    own_importance = [
        value
        * (_IN_FURNITURE if is_boilerplate else _element_weight(element, *location))
        for element, value, is_boilerplate, *location in zip(
            elements, content_importance, in_boilerplate, in_region, is_adjacent
        )
    ]
    n_chars = _subtree_sums(elements, [element.n_chars for element in elements])
    weighted_chars = _subtree_sums(
        elements,
        [value * element.n_chars for element, value in zip(elements, own_importance)],
    )
    contains_core = _subtree_sums(
        elements, [idx == core for idx in range(len(elements))]
    )
    cutoff = threshold * content_importance[core]

    def is_noise(idx: int) -> bool:
        if contains_core[idx] or not n_chars[idx] or not elements[idx].children:
            return False
        layout = nodes[idx].tempered(nodes[idx].presentation)
        return (
            _PRESENTATION_WEIGHT * layout
            + (1 - _PRESENTATION_WEIGHT) * weighted_chars[idx] / n_chars[idx]
            < cutoff
        )

    pruned = _propagate_flags(elements, [is_noise(idx) for idx in range(len(elements))])
    keep_mask = [
        idx == core or (not pruned[idx] and own_importance[idx] >= cutoff)
        for idx, _ in page.blocks
    ]
    is_adjustable = [
        inside and not (flagged or has_core)
        for inside, flagged, has_core in zip(in_region, in_boilerplate, contains_core)
    ]
    keep_mask = _adjust_tables_and_headings(page, keep_mask, is_adjustable)
    return " ".join(
        text for (_, text), is_kept in zip(page.blocks, keep_mask) if is_kept
    )


def _content_scores(
    elements: list[Element], nodes: list[NodeImportance], in_boilerplate: list[bool]
) -> list[float]:
    """Score each element by its own non-link characters, weighted by variation across the site. Boilerplate gets 0."""
    return [
        (
            0.0
            if is_boilerplate
            else max(node.content, _EPSILON) * (element.n_chars - element.n_link_chars)
        )
        for element, node, is_boilerplate in zip(elements, nodes, in_boilerplate)
    ]


def _adjust_tables_and_headings(
    page: Outline, keep_mask: list[bool], is_adjustable: list[bool]
) -> list[bool]:
    """Return the per-block ``keep_mask``, adjusted for the tables and headings flagged in ``is_adjustable``.

    Entropy is a weak signal for both: column names and section headings recur across a site without being
    boilerplate, and a heading such as '3 replies' varies without being content.
    """
    elements, keep_mask = page.elements, list(keep_mask)
    targets = [
        idx
        for idx, element in enumerate(elements)
        if is_adjustable[idx]
        and (element.tag == "table" or element.tag in HEADINGS)
        and element.tag != "h1"
    ]
    if not targets:
        return keep_mask
    spans, last_table_end = _block_spans(page), 0
    for idx in targets:
        if (
            elements[idx].tag == "table"
            and (cells := spans[idx])
            and cells.start >= last_table_end
        ):
            keep_mask[cells.start : cells.stop] = [
                any(keep_mask[cells.start : cells.stop])
            ] * len(cells)
            last_table_end = cells.stop
    last_kept = max(
        (block_idx for block_idx, is_kept in enumerate(keep_mask) if is_kept),
        default=-1,
    )
    for idx in reversed(targets):
        heading = spans[idx]
        if (
            elements[idx].tag in HEADINGS
            and heading
            and heading.stop in spans[elements[idx].parent]
        ):
            if keep_mask[heading.stop] or heading.stop > last_kept:
                keep_mask[heading.start : heading.stop] = [
                    keep_mask[heading.stop]
                ] * len(heading)
            while last_kept >= 0 and not keep_mask[last_kept]:
                last_kept -= 1
    return keep_mask


def _find_unmarked_comments(page: Outline, scores: list[float]) -> set[int]:
    """Return the element indices of user comments that the markup does not label as such.

    Comments are siblings with the same signature that each start with a byline, outside any declared article and after
    the title and lead paragraph. Labels that are all identical, or only number the siblings, do not count as bylines.
    """
    elements = page.elements
    siblings_by_signature = defaultdict(list)
    in_article = _propagate_flags(
        elements, [element.tag == "article" for element in elements]
    )
    for idx, element in enumerate(elements):
        if element.tag in _POST_TAGS and element.children and not in_article[idx]:
            siblings_by_signature[element.parent, element.signature].append(idx)
    groups = [indices for indices in siblings_by_signature.values() if len(indices) > 1]
    if not groups:
        return set()

    owners = [idx for idx, _ in page.blocks]
    spans = _block_spans(page)
    title = next(
        (
            n
            for n, idx in enumerate(owners)
            if elements[idx].tag == "h1" and scores[idx] >= 1
        ),
        len(owners),
    )
    lead = next(
        (n for n in range(title + 1, len(owners)) if scores[owners[n]] > _BYLINE_CHARS),
        len(owners),
    )

    def starts_with_byline(idx: int) -> bool:
        if len(spans[idx]) < 2 or spans[idx].start <= lead:
            return False
        owner, text = page.blocks[spans[idx].start]
        return (
            elements[owner].tag in _BYLINE_TAGS
            and len(text) <= _BYLINE_CHARS
            and not text.endswith(tuple(".!?"))
        )

    def has_varying_bylines(indices: list[int]) -> bool:
        return (
            len(
                {
                    page.blocks[spans[idx].start][1].replace(str(n), "")
                    for n, idx in enumerate(indices, 1)
                }
            )
            > 1
        )

    threads = [
        indices
        for indices in groups
        if all(map(starts_with_byline, indices)) and has_varying_bylines(indices)
    ]
    return {idx for indices in threads for idx in indices}


def _block_spans(page: Outline) -> list[range]:
    """Return the range of block indices within each element's subtree."""
    elements = page.elements
    starts = [len(page.blocks)] * len(elements)
    stops = [0] * len(elements)
    for block_idx, (idx, _) in enumerate(page.blocks):
        starts[idx], stops[idx] = min(starts[idx], block_idx), block_idx + 1
    for idx in range(len(elements) - 1, 0, -1):
        parent = elements[idx].parent
        starts[parent], stops[parent] = min(starts[parent], starts[idx]), max(
            stops[parent], stops[idx]
        )
    return list(map(range, starts, stops))


def _element_weight(element: Element, in_region: bool, is_adjacent: bool) -> float:
    non_link_ratio = 1 - element.n_link_chars / max(1, element.n_chars)
    if in_region and element.tag in PROSE_TAGS:
        return _IN_PROSE * (non_link_ratio if element.tag == "li" else 1)
    if in_region or element.tag == "h1":
        return non_link_ratio
    if not is_adjacent:
        return non_link_ratio * _ELSEWHERE
    return non_link_ratio * (
        1 if element.tag in HEADINGS else min(1, element.n_chars / _FULL_WEIGHT_CHARS)
    )


def _is_region_continuation(elements: list[Element], idx: int, region: int) -> bool:
    """Return whether an element is the main region, or a sibling of the same class that continues the article."""
    element, main = elements[idx], elements[region]
    has_class = main.signature != main.tag and main.tag != "article"
    return idx == region or (
        has_class
        and (element.parent, element.signature) == (main.parent, main.signature)
    )


def _flag_adjacent(elements: list[Element], region: int) -> list[bool]:
    """Flag the region's parent, that parent's children, and prose elements nested directly in them."""
    region_parent = elements[region].parent
    flags = [
        region_parent in (idx, element.parent) for idx, element in enumerate(elements)
    ]
    for idx, element in enumerate(elements):
        flags[idx] = flags[idx] or (element.tag in PROSE_TAGS and flags[element.parent])
    return flags


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag elements in subtrees marked as boilerplate, ignoring markers on wrappers of the article itself."""
    in_article = _propagate_flags(
        elements,
        [element.tag == "article" and not element.is_furniture for element in elements],
    )
    is_title = [element.tag == "h1" for element in elements]
    is_main = [
        e.tag == "main" or (title and inside)
        for e, title, inside in zip(elements, is_title, in_article)
    ]
    first_main = is_main.index(True) if any(is_main) else -1
    article_title = next(
        (
            idx
            for idx, conditions in enumerate(zip(is_title, in_article))
            if all(conditions)
        ),
        -1,
    )
    contains_main = _subtree_sums(
        elements, [idx in (first_main, article_title) for idx in range(len(elements))]
    )
    contains_title = _subtree_sums(elements, is_title)
    n_prose_chars = _subtree_sums(
        elements, [element.n_chars * (element.tag == "p") for element in elements]
    )
    flags = [
        element.is_furniture
        and not main
        and not (first_main < 0 and title and 2 * prose > n_prose_chars[0])
        for element, main, title, prose in zip(
            elements, contains_main, contains_title, n_prose_chars
        )
    ]
    return _propagate_flags(elements, flags)


def _find_main_region(elements: list[Element], scores: list[float]) -> tuple[int, bool]:
    """Return the index of the element containing the article, and whether the markup explicitly declares it."""
    subtree_scores = _subtree_sums(elements, scores)
    declared = [
        idx
        for idx, element in enumerate(elements)
        if element.tag in ("article", "main") and subtree_scores[idx]
    ]
    if declared:
        n_titles = _subtree_sums(
            elements, [element.tag == "h1" for element in elements]
        )
        return (
            max(
                declared,
                key=lambda idx: (
                    n_titles[idx] > 0,
                    elements[idx].tag != "main",
                    subtree_scores[idx],
                ),
            ),
            True,
        )
    container_scores = list(scores)
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        if element.tag in PROSE_TAGS or (element.parent and not element.children):
            container_scores[element.parent] += container_scores[idx]
    for title_parent in {
        element.parent
        for element, score in zip(elements, scores)
        if element.tag == "h1" and score >= 1
    }:
        container_scores[title_parent] *= _TITLE_BONUS
    return container_scores.index(max(container_scores)), False


def _subtree_sums(elements: list[Element], values: list) -> list:
    sums = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _propagate_flags(elements: list[Element], flags: list[bool]) -> list[bool]:
    flags = list(flags)
    for idx in range(1, len(elements)):
        flags[idx] = flags[idx] or flags[elements[idx].parent]
    return flags
