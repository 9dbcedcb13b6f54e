"""Locate a page's article based on which of its words are repeated across the host.

Blocks are grouped into containers, one per enclosing grouping element. The container with the most unique
words is the article's core, and every container that is mostly unique also belongs to the article. These are
kept in full, since articles quote and copy each other. Outside the article, only unique word runs are kept.

A container's *slot* is its position in the page layout combined with the tags of its blocks. Slot usage on the
host's other pages resolves cases that are ambiguous on a single page: a copied article has no unique words,
while an advert that appears only once is entirely unique.
"""

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import compress, takewhile
from typing import NamedTuple

import numpy as np

from daybook.llm.html_blocks import BODY_CONTAINER_ID, PLAIN, Block

_HEADLINE_TAGS = ("h1", "h2")
# A body with fewer unique words is treated as an edited copy of another page.
_MIN_UNIQUE_WORDS = 16


class SlotUsage(NamedTuple):
    """How a page uses a slot: for its core, for repeated text that shares no tags with the core, or neither."""

    slot: int
    is_core: bool
    is_repeat: bool


class MainText(NamedTuple):
    """The extracted text, with counts of the words dropped as repeats and those dropped only for their markup."""

    text: str
    repeated_words: int
    marked_words: int


@dataclass
class _Container:
    words: int = 0
    unique: int = 0
    tags: set[str] = field(default_factory=set)


class CoveredPage:
    """A page's blocks, each with a boolean mask of the words that are covered by a repeated run."""

    def __init__(
        self, blocks: Sequence[Block], repeat_masks: Sequence[np.ndarray]
    ) -> None:
        if _is_content_markup_misplaced(blocks, repeat_masks):
            blocks = [
                block._replace(kind=PLAIN) if block.unmarked else block
                for block in blocks
            ]
        self._blocks, self._covered = blocks, repeat_masks
        self._containers: dict[int, _Container] = defaultdict(_Container)
        for block, mask in zip(blocks, repeat_masks, strict=True):
            if block.kind == PLAIN:
                container = self._containers[block.container]
                container.words += len(mask)
                container.unique += len(mask) - np.count_nonzero(mask)
                container.tags.add(block.tag)

    def slot_uses(self) -> Iterator[SlotUsage]:
        """Yield each container's slot usage, for inferring the host's layout. Pages without unique words yield nothing."""
        core = max(
            self._containers.values(),
            key=lambda container: container.unique,
            default=_Container(),
        )
        if core.unique:
            for container_id, stats in self._containers.items():
                yield SlotUsage(
                    self._slot(container_id),
                    stats is core,
                    not stats.unique and stats.tags.isdisjoint(core.tags),
                )

    def main_text(
        self, article_slots: Collection[int], rotating_slots: Collection[int]
    ) -> MainText:
        """Extract the article and the unique runs around it. Markup only filters unique words outside the article."""
        rotating_ids = {
            container_id
            for container_id in self._containers
            if self._slot(container_id) in rotating_slots
        }
        article_indices = self._article(article_slots, rotating_ids)
        texts, repeated_words, marked_words = [], 0, 0
        for i, (block, mask) in enumerate(
            zip(self._blocks, self._covered, strict=True)
        ):
            if i in article_indices:
                texts.append(block.text)
                continue
            unique_words = (
                []
                if block.container in rotating_ids
                else list(compress(block.text.split(" "), ~mask))
            )
            repeated_words += len(mask) - len(unique_words)
            if block.kind != PLAIN:
                marked_words += len(unique_words)
            elif unique_words:
                texts.append(" ".join(unique_words))
        return MainText("\n\n".join(texts), repeated_words, marked_words)

    def _slot(self, container_id: int) -> int:
        return zlib.crc32(
            " ".join(sorted(self._containers[container_id].tags)).encode(), container_id
        )

    def _article(
        self, article_slots: Collection[int], rotating_ids: set[int]
    ) -> set[int]:
        """Return the indices of the blocks in the article's containers, plus blocks between them with the same tags."""
        non_rotating = {
            container_id: stats
            for container_id, stats in self._containers.items()
            if container_id not in rotating_ids
        }
        if not (containers := non_rotating or self._containers):
            return set()
        slot_matches = {
            container_id
            for container_id in containers
            if self._slot(container_id) in article_slots
        }
        selected_ids = (
            slot_matches
            | self._headed()
            | {
                container_id
                for container_id, stats in containers.items()
                if 2 * stats.unique >= stats.words
            }
        )
        core_id = max(
            containers,
            key=lambda container_id: (
                containers[container_id].unique,
                containers[container_id].words,
            ),
        )
        if not selected_ids or (containers[core_id].unique and not slot_matches):
            selected_ids.add(core_id)

        plain_blocks = [
            (i, block) for i, block in enumerate(self._blocks) if block.kind == PLAIN
        ]
        selected_indices = [
            i for i, block in plain_blocks if block.container in selected_ids
        ]
        tags = set().union(
            *(self._containers[container_id].tags for container_id in selected_ids)
        )
        span_indices = {
            i
            for i, block in plain_blocks
            if selected_indices[0] <= i <= selected_indices[-1] and block.tag in tags
        }
        return span_indices.difference(self._frame())

    def _frame(self) -> Iterator[int]:
        """Yield the indices of repeated header and footer blocks on a page where no element wraps the article.

        If any of them use a different tag from the page's unique text, the header or footer ends at the innermost one.
        """
        if (
            self._containers.get(BODY_CONTAINER_ID, _Container()).unique
            < _MIN_UNIQUE_WORDS
        ):
            return
        fully_repeated = [mask.all() for mask in self._covered]
        headlines = self._headlines()
        if headlines and all(is_repeated for _, is_repeated in headlines):
            return
        content_tag = self._blocks[
            np.argmax([np.count_nonzero(~mask) for mask in self._covered])
        ].tag
        for scan_order in (
            range(len(fully_repeated)),
            reversed(range(len(fully_repeated))),
        ):
            edge_indices = list(
                takewhile(
                    lambda i: fully_repeated[i]
                    and self._blocks[i].container == BODY_CONTAINER_ID,
                    scan_order,
                )
            )
            mismatch_depths = (
                depth
                for depth, i in enumerate(edge_indices, 1)
                if self._blocks[i].tag != content_tag
            )
            yield from edge_indices[: max(mismatch_depths, default=len(edge_indices))]

    def _headed(self) -> set[int]:
        """Return the container of the first unique headline.

        A copied page has no unique headline, so fall back to the first headline container with an ``h1`` and other text.
        """
        headlines = self._headlines()
        unique_headline_ids = [
            container_id for container_id, is_repeated in headlines if not is_repeated
        ]
        fallback_ids = [
            container_id
            for container_id, _ in headlines
            if self._containers[container_id].tags > {"h1"}
        ]
        return set((unique_headline_ids or fallback_ids)[:1])

    def _headlines(self) -> list[tuple[int, bool]]:
        """Return ``(container_id, is_repeated)`` for each headline."""
        return [
            (block.container, mask.all())
            for block, mask in zip(self._blocks, self._covered, strict=True)
            if block.kind == PLAIN and block.tag in _HEADLINE_TAGS
        ]


def has_choice(blocks: Sequence[Block]) -> bool:
    """Return whether the page has more than one candidate container for its article."""
    may_override_markup = any(block.unmarked and block.tag == "h1" for block in blocks)
    return (
        len(
            {
                block.container
                for block in blocks
                if block.kind == PLAIN or (may_override_markup and block.unmarked)
            }
        )
        > 1
    )


def _is_content_markup_misplaced(
    blocks: Sequence[Block], repeat_masks: Sequence[np.ndarray]
) -> bool:
    """Return whether everything marked up as content is repeated, while a unique headline and text lie outside it."""
    pairs = list(zip(blocks, repeat_masks, strict=True))
    unmarked_counts = [
        (block.tag, np.count_nonzero(~mask)) for block, mask in pairs if block.unmarked
    ]
    if (
        not any(tag == "h1" and num_unique for tag, num_unique in unmarked_counts)
        or sum(num_unique for _, num_unique in unmarked_counts) < _MIN_UNIQUE_WORDS
    ):
        return False
    return all(
        block.tag != "h1" and mask.all() for block, mask in pairs if block.kind == PLAIN
    )
