"""Select a page's main content blocks using their position and their repetition across the host."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import dropwhile
from typing import NamedTuple

from adtally.llm.markup import Block, Box, Role

_COPIED_CORE_SHARE = 0.75
_TITLE_BONUS = 16
_MIN_PARAGRAPH_CHARS = 40
_CARD_PARAGRAPHS = 2

# Matches a comment byline: a date, a time or an attribution word.
_BYLINE_PATTERN = re.compile(
    r"\d[-./]\d\d?[-./]\d\d|\d, \d{4}\b|\d:\d\d\b|\b(?:ago|says|wrote):?$"
)


class BlockRepetition(NamedTuple):
    """Flags for a block that is mostly common or template text, plus ``novelty`` (1 if unique)."""

    common: bool
    template: bool
    novelty: float


def select_content_blocks(
    blocks: list[Block], boxes: list[Box], repetitions: list[BlockRepetition]
) -> list[str]:
    """Return the text of each main content block.

    The *core* is the box whose direct text has the highest weight. Blocks outside it must be
    unique, not link-heavy, outside any card, and near the core.
    """
    weights = _compute_box_weights(blocks, boxes, repetitions)
    scope = _find_semantic_scope(
        boxes, weights, {block.box for block in blocks if block.is_title}
    )
    in_scope = _with_descendants(boxes, {scope})
    core = max(in_scope, key=lambda box_id: (weights[box_id], -box_id))
    near_core, cards = set(), set()
    if any(block.box != core for block in blocks):
        near_core, cards = _find_boxes_near_core(
            blocks, boxes, core, scope
        ), _find_cards(blocks, boxes, core)

    core_lengths = [
        len(block.text) * (block.box == core and not block.is_title) for block in blocks
    ]
    is_duplicate = (
        sum(length for length, rep in zip(core_lengths, repetitions) if rep.common)
        > sum(core_lengths) / 2
    )
    template_chars = sum(
        length for length, rep in zip(core_lengths, repetitions) if rep.template
    )
    is_mostly_template = template_chars >= _COPIED_CORE_SHARE * sum(core_lengths)

    def should_keep(block: Block, repetition: BlockRepetition) -> bool:
        in_core = block.box == core
        if block.box in cards:
            return False
        if _is_link_heavy(block) and not (
            boxes[scope].role == Role.ARTICLE and in_core
        ):
            return False
        if in_core or (
            scope and block.box in in_scope and (is_duplicate or block.is_title)
        ):
            return is_mostly_template or not repetition.template
        return not repetition.common and (block.box in near_core or block.is_title)

    return [
        block.text
        for block, repetition in zip(blocks, repetitions)
        if should_keep(block, repetition)
    ]


def _find_boxes_near_core(
    blocks: list[Block], boxes: list[Box], core: int, scope: int
) -> set[int]:
    """Return the semantic scope, boxes of the core's kind, its lead and body, and title wrappers."""
    same_kind = {
        box_id for box_id, box in enumerate(boxes) if box.kind == boxes[core].kind
    }
    wrappers = {block.box for block in blocks if block.is_title} & _with_ancestors(
        boxes, {core}
    ) - {0}
    return wrappers | _with_descendants(
        boxes, same_kind | {scope or core} | _find_lead_and_body(blocks, boxes, core)
    )


def _find_lead_and_body(blocks: list[Block], boxes: list[Box], core: int) -> set[int]:
    """Return the one-paragraph box after the title and the next box, if either contains the core."""
    blocks_from_title = [*dropwhile(lambda block: not block.is_title, blocks)]
    paragraph_boxes = [block.box for block in blocks_from_title if _is_paragraph(block)]
    if len(paragraph_boxes) < 2:
        return set()
    lead = paragraph_boxes[0]
    parent = boxes[paragraph_boxes[0]].parent
    body = {
        box_id
        for box_id in _with_ancestors(boxes, {paragraph_boxes[1]}) - {0}
        if boxes[box_id].parent == parent
    }
    if lead in _with_ancestors(boxes, {blocks_from_title[0].box, *paragraph_boxes[1:]}):
        return set()
    return {lead, *body} if core in _with_descendants(boxes, {lead, *body}) else set()


def _find_cards(blocks: list[Block], boxes: list[Box], core: int) -> set[int]:
    """Return the boxes of comments, teasers and offers that the markup does not label as such.

    Sibling boxes of the same kind are cards only if all of them are candidates, which is rare for
    article sections. A parent box that holds only a caption for its cards is included too.
    """
    title_boxes = {block.box for block in blocks if block.is_title}
    protected = _with_ancestors(
        boxes, {core} | title_boxes | _find_lead_and_body(blocks, boxes, core)
    )
    paragraph_counts = Counter(block.box for block in blocks if _is_paragraph(block))
    candidates = (
        _find_card_candidates(blocks, boxes, _sum_subtrees(boxes, paragraph_counts))
        - protected
    )
    sibling_groups: dict[tuple[int, int], set[int]] = defaultdict(set)
    for box_id in _with_ancestors(boxes, {block.box for block in blocks}):
        sibling_groups[boxes[box_id].parent, boxes[box_id].kind].add(box_id)
    cards = _with_descendants(
        boxes,
        set().union(
            *(group for group in sibling_groups.values() if group <= candidates)
        ),
    )
    content_boxes = _with_ancestors(boxes, paragraph_counts.keys() - cards)
    block_counts = Counter(block.box for block in blocks)
    card_parents = {boxes[card].parent for card in cards} - content_boxes - protected
    return cards | {parent for parent in card_parents if block_counts[parent] == 1}


def _find_card_candidates(
    blocks: list[Block], boxes: list[Box], paragraph_counts: list[float]
) -> set[int]:
    """Return the boxes that start with a byline, or have few paragraphs plus links or a form."""
    blocks_by_box: dict[int, list[Block]] = defaultdict(list)
    first_blocks: dict[int, Block] = {}
    for block in blocks:
        blocks_by_box[box_id := block.box].append(block)
        while box_id not in first_blocks:
            first_blocks[box_id], box_id = block, boxes[box_id].parent
    form_parents = {box.parent for box in boxes if box.role == Role.FORM}
    block_counts = _sum_subtrees(boxes, Counter(block.box for block in blocks))
    sibling_counts = Counter(
        (boxes[box_id].parent, boxes[box_id].kind) for box_id in first_blocks
    )

    def is_card_candidate(box_id: int) -> bool:
        first_block = first_blocks[box_id]
        link_count = sum(map(_is_link_heavy, blocks_by_box[box_id]))
        is_short = paragraph_counts[box_id] <= _CARD_PARAGRAPHS
        has_similar_siblings = (
            sibling_counts[boxes[box_id].parent, boxes[box_id].kind] > 1
        )
        has_byline = _is_byline(first_block) and block_counts[box_id] > 1
        is_comment = has_byline and (
            has_similar_siblings or (link_count > 0 and is_short)
        )
        is_teaser = is_short and has_similar_siblings and _is_link_heavy(first_block)
        is_offer = paragraph_counts[box_id] <= 1 and box_id in form_parents
        is_menu = (
            not paragraph_counts[box_id]
            and first_block.box == box_id
            and link_count >= max(len(blocks_by_box[box_id]) - 1, 2)
        )
        return is_comment or is_teaser or is_offer or is_menu

    return set(filter(is_card_candidate, first_blocks))


def _compute_box_weights(
    blocks: list[Block], boxes: list[Box], repetitions: list[BlockRepetition]
) -> list[float]:
    """Weight each box by the length of its non-link text, scaled by novelty.

    An article follows its title and precedes its comments, so text after a unique title gets a
    bonus multiplier that halves with each subsequent box.
    """
    weights = [0.0] * len(boxes)
    bonuses: dict[int, float] = {}
    for block, repetition in zip(blocks, repetitions):
        if bonuses or (block.is_title and not repetition.common):
            bonuses.setdefault(block.box, max(_TITLE_BONUS * 0.5 ** len(bonuses), 1))
        bonus = 1 if block.is_title else bonuses.get(block.box, 1)
        weights[block.box] += (
            len(block.text) * (1 - block.link_share) * repetition.novelty * bonus
        )
    return weights


def _find_semantic_scope(
    boxes: list[Box], weights: list[float], title_boxes: set[int]
) -> int:
    """Return the article box, falling back to main and then the page (box 0). Ignore teasers."""
    subtree_weights, title_boxes = _sum_subtrees(boxes, weights), _with_ancestors(
        boxes, title_boxes
    )
    min_weight = max(weights) / 5
    candidates = (
        box_id
        for box_id, box in enumerate(boxes)
        if box.role > Role.PLAIN
        and (box_id in title_boxes or subtree_weights[box_id] > min_weight)
    )
    return max(
        candidates,
        key=lambda box_id: (boxes[box_id].role, subtree_weights[box_id]),
        default=0,
    )


def _with_descendants(boxes: list[Box], box_ids: set[int]) -> set[int]:
    """Return the given boxes and all their descendants."""
    result = set(box_ids)
    for box_id, box in enumerate(boxes):
        if box.parent in result:
            result.add(box_id)
    return result


def _with_ancestors(boxes: list[Box], box_ids: set[int]) -> set[int]:
    """Return the given boxes and all their ancestors."""
    result = set(box_ids)
    for box_id in reversed(range(len(boxes))):
        if box_id in result:
            result.add(boxes[box_id].parent)
    return result


def _sum_subtrees(boxes: list[Box], values: list[float] | Counter[int]) -> list[float]:
    """Return each box's value plus the values of all its descendants."""
    totals = [values[box_id] for box_id in range(len(boxes))]
    for box_id in reversed(range(1, len(boxes))):
        totals[boxes[box_id].parent] += totals[box_id]
    return totals


def _is_link_heavy(block: Block) -> bool:
    return block.link_share > 0.5


def _is_byline(block: Block) -> bool:
    return not (block.heading_level or _is_paragraph(block)) and bool(
        _BYLINE_PATTERN.search(block.text)
    )


def _is_paragraph(block: Block) -> bool:
    return len(block.text) >= _MIN_PARAGRAPH_CHARS and not (
        block.heading_level or _is_link_heavy(block)
    )
