"""Detect reader comments that cannot be identified by class or id.

Comments are siblings with the same tag and class, each with a paragraph and a byline, that come after prose rather
than between its paragraphs. Elements that start with a heading are treated as sections, and lists as continuing the
preceding paragraphs, unless a title introduces them as comments. A container with such a title is flagged as a whole
if the title includes a comment count, or if the container is not one of several similar sections.
"""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from fairtally.llm.html_signs import (
    COMMENT_WORDS,
    TextBlock,
    BoilerplateLevel,
    is_comments_heading,
    is_section_label,
    name_words,
)
from fairtally.llm.html_tree import Element

_POST_TAGS = frozenset("article div li section".split())
# Short text in these tags is content, not a comment's byline.
_ITEM_TAGS = frozenset("blockquote dd li td th".split())
# Matches "3 comments" or "Comments (3)", but not the section heading "3. Comments".
_COMMENT_COUNT_PATTERN = re.compile(r"^\d+ [a-z]|\(\d+\)")


class ThreadDetector:
    """Detects comment threads from a page's ``elements``, their ``boilerplate_levels`` and its visible ``blocks``."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[TextBlock],
        boilerplate_levels: list[BoilerplateLevel],
    ) -> None:
        self._blocks = blocks
        self._n_paragraphs_before = [
            0,
            *itertools.accumulate(block.is_paragraph for block in blocks),
        ]
        # For each element, track its first and last block index and the indices of its non-boilerplate child paragraphs.
        self._firsts, self._lasts = starts, ends = [len(blocks)] * len(elements), [
            -1
        ] * len(elements)
        self._prose = defaultdict(list)
        self._rows = defaultdict(list)
        for block_index, block in enumerate(blocks):
            container = block.holder
            starts[container.index], ends[container.index] = (
                min(starts[container.index], block_index),
                block_index,
            )
            if (
                container.tag == "p"
                and block.is_paragraph
                and not boilerplate_levels[container.index]
            ):
                self._prose[container.parent].append(container.index)
        for element in reversed(elements[1:]):
            child = element.index
            parent = element.parent.index
            starts[parent], ends[parent] = min(starts[parent], starts[child]), max(
                ends[parent], ends[child]
            )
            if element.tag in _POST_TAGS and ends[child] >= 0:
                self._rows[parent, element.make].append(element)

    def posts(self) -> Iterator[Element]:
        """Yield the elements that contain a single comment or a whole thread."""
        for siblings in self._rows.values():
            yield from (
                siblings if self._is_thread(siblings[::-1]) else self._titled(siblings)
            )

    def _is_thread(self, siblings: list[Element]) -> bool:
        first = siblings[0]
        if len(siblings) < (
            2 if first.attributes.get("class") else 3
        ) or not self._follows_prose(first):
            return False
        title_candidates = (
            self._first_block(first.parent),
            self._blocks[self._firsts[first.index] - 1],
        )
        titles = (
            block.text
            for block in title_candidates
            if block.is_label and block.holder.tag != "h1"
        )
        has_comments_title = any(COMMENT_WORDS & name_words(title) for title in titles)
        if first.tag == "li" and self._prose_around(first) and not has_comments_title:
            return False
        return all(
            self._is_post(container, has_comments_title) for container in siblings
        )

    def _is_post(self, container: Element, has_comments_title: bool) -> bool:
        first = self._firsts[container.index]
        last = self._lasts[container.index]
        boundary_blocks = self._blocks[first], self._blocks[last]
        labels = (
            block
            for block in boundary_blocks
            if block.is_label and not is_section_label(block.text)
        )
        labels = (
            label
            for label in labels
            if label.holder is container or label.holder.tag not in _ITEM_TAGS
        )
        has_byline = any(
            has_comments_title
            or not (label.is_heading or boundary_blocks[0].is_heading)
            for label in labels
        )
        has_caption_or_code = any(
            block.holder.tag in ("figcaption", "pre") for block in boundary_blocks
        )
        return (
            has_byline
            and not has_caption_or_code
            and self._n_paragraphs_before[first] < self._n_paragraphs_before[last + 1]
        )

    def _titled(self, siblings: list[Element]) -> Iterator[Element]:
        titles = list(map(self._first_block, siblings))
        tag_counts = Counter(title.holder.tag for title in titles)
        for container, title in zip(siblings, titles):
            if (
                title.is_heading
                and title.holder.tag != "h1"
                and title.is_label
                and is_comments_heading(title.text)
            ):
                if self._follows_prose(container) and (
                    tag_counts[title.holder.tag] == 1
                    or _COMMENT_COUNT_PATTERN.search(title.text)
                ):
                    yield container

    def _first_block(self, container: Element) -> TextBlock:
        return self._blocks[self._firsts[container.index]]

    def _prose_around(self, container: Element) -> list[int]:
        """Return the indices of the container's sibling paragraphs, falling back to its parent's siblings."""
        return self._prose[container.parent] or self._prose[container.parent.parent]

    def _follows_prose(self, container: Element) -> bool:
        paragraph_indices = self._prose_around(container)
        is_embedded = (
            bool(paragraph_indices)
            and paragraph_indices[0] < container.index < paragraph_indices[-1]
        )
        return (
            self._n_paragraphs_before[self._firsts[container.index]] > 0
            and not is_embedded
        )
