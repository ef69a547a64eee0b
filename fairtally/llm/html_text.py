"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors, decaying at each
level. A container's score is discounted by its link density and penalised for boilerplate signals on it and its
ancestors. The article consists of the top-scoring container, any siblings and cousins that continue it, and its
headline and lead. Within these, an element is removed on one strong signal or two weak ones, unless it contains the
top-scoring container. Pages are processed within their partitions, without a shuffle.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from fairtally.llm.frames import apply_blockwise, sanitize_text
from fairtally.llm.html_signs import (
    BOILERPLATE_WORDS,
    SITE_WORDS,
    TextBlock,
    BoilerplateLevel,
    is_unread,
    name_words,
    extract_signals,
)
from fairtally.llm.html_threads import ThreadDetector
from fairtally.llm.html_tree import HEADINGS, Element, Page

PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody thead tr ul".split()
)
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# A weak signal scales a score by _WEAK_SHARE. A strong one log-scales it relative to _STRONG_POINTS, so that long
# comment threads cannot outscore a short article, and a notice is not selected as the article of an empty page.
_WEAK_SHARE, _STRONG_POINTS = 0.1, 30
_PROPAGATION_WEIGHTS = {
    BoilerplateLevel.NONE: 1,
    BoilerplateLevel.WEAK: _WEAK_SHARE,
    BoilerplateLevel.STRONG: 0,
}
_SIBLING_SHARE = 0.2
_LONE_SIBLING_SHARE = 0.5
_MIN_SIBLING_POINTS = 8
_MAX_COUSIN_LEVELS, _MIN_MENU_ITEMS = 3, 3
_COPYRIGHT_PATTERN = re.compile(
    r"©|\(c\) *\d{4}|copyright *(©|\(c\)|\d{4})|all rights reserved", re.IGNORECASE
)


def article_text(source: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    return "\n".join(block.text for block in ScoredTree(Page(source)).article())


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _are_parallel_containers(left: Element, right: Element) -> bool:
    """Return whether two containers have a class and match in tag and class up to a common ancestor, as in a grid."""
    for left_node, right_node in itertools.islice(
        zip(_iter_self_and_ancestors(left), _iter_self_and_ancestors(right)),
        _MAX_COUSIN_LEVELS + 1,
    ):
        if left_node is right_node or left_node.make != right_node.make:
            return left_node is right_node and "class" in left.attributes
    return False


class ScoredTree:
    """A page's element tree, scored for main content extraction.

    ``blocks`` holds the visible text blocks and ``doubts`` holds each element's boilerplate level. The other lists
    also have one entry per element.
    """

    def __init__(self, page: Page) -> None:
        self._page, self._elements = page, page.elements
        self._signs = [extract_signals(element) for element in page.elements]
        self._unread = self._downward(map(is_unread, page.elements))
        self.blocks = self._blocks([not hidden for hidden in self._unread])
        self.doubts = [signals.doubt for signals in self._signs]
        self._own_headers = self._find_own_headers()
        for element in (*self._own_headers, *self._frames()):
            self.doubts[element.index] = BoilerplateLevel.NONE
        for element in ThreadDetector(page.elements, self.blocks, self.doubts).posts():
            self.doubts[element.index] = BoilerplateLevel.STRONG

        self._points, *metrics = ([0.0] * len(page.elements) for _ in range(6))
        n_chars, n_link_chars, prose_points, n_paragraphs, n_headings = metrics
        for block in self.blocks:
            container, points = block.holder, block.points
            n_chars[container.index] += len(block.text)
            n_link_chars[container.index] += len(block.text) * block.link_share
            prose_points[container.index] += points * (
                not block.is_link and not block.is_heading
            )
            n_paragraphs[container.index] += block.is_paragraph
            n_headings[container.index] += block.is_heading
            start_node = (
                container.parent
                if container.tag in PARAGRAPH_TAGS and not self._is_apart(container)
                else container
            )
            for weight, ancestor in zip(
                _ANCESTOR_WEIGHTS, _iter_self_and_ancestors(start_node)
            ):
                self._points[ancestor.index] += weight * points
                points *= _PROPAGATION_WEIGHTS[self.doubts[ancestor.index]]
        subtree_sums = (
            self._upward(values, within_furniture=False) for values in metrics
        )
        self._chars, self._linked, self._prose, self._n_paragraphs, self._n_headings = (
            subtree_sums
        )
        self._n_forms = self._upward(element.tag == "form" for element in page.elements)
        self._n_weak = self._downward(
            level is BoilerplateLevel.WEAK for level in self.doubts
        )
        self._n_strong = self._downward(
            level is BoilerplateLevel.STRONG for level in self.doubts
        )

    def score(self, element: Element) -> float:
        if not (points := self._points[element.index]):
            return 0
        signals = self._signs[element.index]
        # A page's main or content container often holds more than the article, so it gets only a small boost.
        if signals.is_landmark and not signals.is_main:
            points = 2 * points + 10
        elif signals.speak_for_article:
            points = 1.25 * points + 1
        score = (
            points
            * (1 - self._link_density(element))
            * _WEAK_SHARE ** self._n_weak[element.index]
        )
        if n_strong := self._n_strong[element.index]:
            return math.log10(1 + score) - n_strong * math.log10(1 + _STRONG_POINTS)
        return score

    def article(self) -> list[TextBlock]:
        top_candidate = max(self._elements, key=self.score)
        article_root = self._widened(top_candidate)
        protected = set(_iter_self_and_ancestors(top_candidate))
        siblings = (
            element
            for element in self._elements
            if element.parent is article_root.parent
        )
        selected = {
            article_root,
            *(
                sibling
                for sibling in siblings
                if self._continues(article_root, sibling)
            ),
            *self._cousins(article_root),
        }
        paragraphs = (block.holder for block in self.blocks if block.is_paragraph)
        core_indices = [
            node.index
            for node in paragraphs
            if self._n_doubts(node) <= self._n_doubts(top_candidate)
            and article_root.holds(node)
        ]
        keep_mask = []
        for element, hidden in zip(self._elements, self._unread):
            in_selection = (
                element in selected
                or element.parent is not None
                and keep_mask[element.parent.index]
            )
            is_eligible = (
                in_selection and not hidden and not self._is_link_list(element)
            )
            keep_mask.append(
                is_eligible
                and (
                    element in protected
                    or not self._is_furniture(element, core_indices)
                )
            )
        if intro := self._opening(keep_mask, self._n_doubts(top_candidate)):
            in_intro = self._downward(element in intro for element in self._elements)
            for element in self._elements:
                if in_intro[element.index] and self._n_doubts(
                    element
                ) <= self._n_doubts(top_candidate):
                    keep_mask[element.index] = not self._unread[element.index]
        # In the article's header, keep the headline and lead but drop bylines and dates.
        in_header = self._downward(
            element in self._own_headers for element in self._elements
        )
        blocks = (
            block for block in self._blocks(keep_mask) if not block.is_advert_label
        )
        return [
            block
            for block in blocks
            if not in_header[block.holder.index]
            or block.is_heading
            or block.is_paragraph
        ]

    def _opening(self, keep_mask: list[bool], max_signals: int) -> set[Element]:
        """Return the last ``h1`` before the selected prose and the lead after it, excluding elements already selected.

        The ``h1`` is treated as the site name instead if a menu comes in between or the article has its own title.
        """
        blocks = self.blocks
        end = next(
            (
                i
                for i, block in enumerate(blocks)
                if keep_mask[block.holder.index] and block.is_paragraph
            ),
            0,
        )
        start = next(
            (i for i in reversed(range(end)) if blocks[i].holder.tag == "h1"), None
        )
        if start is None or self._n_doubts(blocks[start].holder) > max_signals:
            return set()
        candidates = [
            block
            for block in blocks[start:end]
            if self._n_doubts(block.holder) <= max_signals
        ]
        if not keep_mask[blocks[start].holder.index]:
            elements_between = self._elements[
                blocks[start].holder.index : blocks[end].holder.index
            ]
            has_menu = sum(block.is_link for block in candidates) >= _MIN_MENU_ITEMS
            has_title = any(
                block.is_heading and keep_mask[block.holder.index]
                for block in candidates
            )
            if (
                has_menu
                or has_title
                or any(element.tag == "nav" for element in elements_between)
            ):
                return set()
        lead_paragraphs = (
            block.holder
            for block in candidates
            if block.holder.tag == "p" and block.is_paragraph
        )
        return {
            element
            for element in (blocks[start].holder, *lead_paragraphs)
            if not keep_mask[element.index]
        }

    def _blocks(self, keep_mask: list[bool]) -> list[TextBlock]:
        blocks = []
        fragments = (
            fragment
            for fragment in self._page.fragments
            if keep_mask[fragment.element.index]
        )
        for _, group in itertools.groupby(fragments, lambda fragment: fragment.block):
            parts = list(group)
            if text := " ".join("".join(part.text for part in parts).split()):
                n_link_chars = sum(
                    len(part.text.strip()) for part in parts if part.linked
                )
                blocks.append(
                    TextBlock(text, parts[0].holder, min(n_link_chars / len(text), 1))
                )
        return blocks

    def _is_apart(self, element: Element) -> bool:
        """Return whether the element is strong boilerplate, whose text does not count towards its ancestors."""
        return self.doubts[element.index] is BoilerplateLevel.STRONG

    def _downward(self, values: Iterable[int]) -> list[int]:
        """Sum each element's value with those of its ancestors."""
        sums = list(values)
        for element in self._elements[1:]:
            sums[element.index] += sums[element.parent.index]
        return sums

    def _upward(
        self, values: Iterable[float], within_furniture: bool = True
    ) -> list[float]:
        """Sum each element's value with those of its descendants."""
        sums = list(values)
        for element in reversed(self._elements[1:]):
            if sums[element.index] and (
                within_furniture or not self._is_apart(element)
            ):
                sums[element.parent.index] += sums[element.index]
        return sums

    def _count(self, blocks: Iterable[TextBlock]) -> list[float]:
        counts = [0] * len(self._elements)
        for block in blocks:
            counts[block.holder.index] += 1
        return self._upward(counts)

    def _find_own_headers(self) -> set[Element]:
        """Return the article and section headers, excluding the site header."""
        in_section = self._downward(
            element.tag in ("article", "section") for element in self._elements
        )

        def is_article_header(header: Element) -> bool:
            signals = self._signs[header.index]
            parent_signals = self._signs[header.parent.index]
            in_article = (
                in_section[header.index]
                or signals.speak_for_article
                or parent_signals.speak_for_article
            )
            return in_article and SITE_WORDS.isdisjoint(signals.words)

        return {
            element
            for element in self._elements
            if self._signs[element.index].is_header and is_article_header(element)
        }

    def _frames(self) -> list[Element]:
        """Return page-level wrappers, such as a form, that were flagged as boilerplate.

        A wrapper contains the page's main landmark, headline or prose.
        """
        n_mains = self._upward(signals.is_main for signals in self._signs)
        n_blocks = self._count(self.blocks)
        n_paragraphs = self._count(block for block in self.blocks if block.is_paragraph)
        n_headlines = self._count(
            block for block in self.blocks if block.holder.tag == "h1"
        )

        def is_page_wrapper(index: int) -> bool:
            has_all_headlines = 0 < n_headlines[index] == n_headlines[0]
            n_inner_paragraphs = n_paragraphs[index]
            if (
                n_mains[index]
                or n_inner_paragraphs > 1
                and (has_all_headlines or n_blocks[index] == n_blocks[0])
            ):
                return True
            is_candidate = (
                self.doubts[index] is BoilerplateLevel.WEAK
                or has_all_headlines
                and not self._signs[index].is_header
            )
            return is_candidate and 0 < n_inner_paragraphs == n_paragraphs[0]

        return [
            element
            for element in self._elements
            if self.doubts[element.index] and is_page_wrapper(element.index)
        ]

    def _n_doubts(self, element: Element) -> int:
        return self._n_weak[element.index] + self._n_strong[element.index]

    def _link_density(self, element: Element) -> float:
        return self._linked[element.index] / max(self._chars[element.index], 1)

    def _widened(self, element: Element) -> Element:
        """Return the enclosing ``article`` if there is one; otherwise walk up past lists, quotes and bare wrappers."""
        if article := next(
            (
                ancestor
                for ancestor in _iter_self_and_ancestors(element)
                if ancestor.tag == "article"
            ),
            None,
        ):
            return article
        while (
            element.parent
            and not self._signs[element.index].is_landmark
            and not self._is_apart(element)
        ):
            if (
                element.tag not in _PROSE_TAGS
                and self._chars[element.parent.index] > self._chars[element.index]
            ):
                break
            element = element.parent
        return element

    def _continues(self, article_root: Element, sibling: Element) -> bool:
        same_template = sibling.make == article_root.make
        if (
            self._link_density(sibling) > 1 / 3
            or self._signs[article_root.index].is_landmark
            and not same_template
        ):
            return False
        if sibling.tag in _PROSE_TAGS or sibling in self._own_headers:
            return sibling not in self._legal_lines
        if same_template and (
            "class" in article_root.attributes or article_root.tag == "section"
        ):
            return True
        return not self.doubts[sibling.index] and self._is_weighty(
            article_root, sibling
        )

    def _cousins(self, article_root: Element) -> list[Element]:
        if self._signs[article_root.index].is_landmark:
            return []
        cousins = (
            element
            for element in self._elements
            if _are_parallel_containers(article_root, element)
            and element is not article_root
        )
        candidates = (
            cousin
            for cousin in cousins
            if self._n_doubts(cousin) <= self._n_doubts(article_root)
        )
        return [
            cousin
            for cousin in candidates
            if self._link_density(cousin) <= 1 / 3
            and self._is_weighty(article_root, cousin)
        ]

    def _is_weighty(self, article_root: Element, container: Element) -> bool:
        """Return whether ``container`` has enough prose to be included in the article.

        A single paragraph is treated as a notice or ad unless it is large relative to the article. Paragraphs that
        each have a linked heading are treated as teasers for other pages.
        """
        n_paragraphs = self._n_paragraphs[container.index]
        min_ratio = _SIBLING_SHARE if n_paragraphs > 1 else _LONE_SIBLING_SHARE
        if self._prose[container.index] < max(
            min_ratio * self._prose[article_root.index], _MIN_SIBLING_POINTS
        ):
            return False
        return not 1 < n_paragraphs <= self._n_linked_headings[container.index]

    @cached_property
    def _n_linked_headings(self) -> list[float]:
        return self._count(
            block for block in self.blocks if block.is_heading and block.is_link
        )

    @cached_property
    def _legal_lines(self) -> set[Element]:
        return {
            block.holder
            for block in self.blocks
            if _COPYRIGHT_PATTERN.match(block.text)
        }

    def _is_link_list(self, element: Element) -> bool:
        """Return whether the element is an unmarked menu: mostly links, with no substantial paragraph."""
        is_list_like = element.tag in _LIST_TAGS or element.parent is None
        return (
            is_list_like
            and self._link_density(element) > 0.5
            and self._prose[element.index] < 2
        )

    def _is_furniture(self, element: Element, core_indices: list[int]) -> bool:
        """Return whether the element is boilerplate. A weak class or id signal requires a second signal.

        That can be high link density, a form, too little text for a section, or being a container outside the range
        of ``core_indices``, the indices of the article's non-boilerplate paragraphs.
        """
        index = element.index
        is_container = element.tag not in _PROSE_TAGS
        if self.doubts[index] is not BoilerplateLevel.WEAK or not self._chars[index]:
            return self._is_apart(element)
        is_section = element.tag == "section"
        is_too_short = self._n_paragraphs[index] < (
            1 if is_section or self._n_headings[index] else 2
        )
        class_matches = not is_section and BOILERPLATE_WORDS & name_words(
            element.attributes.get("class", "")
        )
        is_outside_core = (
            bool(class_matches and core_indices)
            and not core_indices[0] < index < core_indices[-1]
        )
        return (
            self._link_density(element) > 1 / 3
            or is_container
            and (self._n_forms[index] > 0 or is_too_short or is_outside_core)
        )


def main_text(html: Column | str) -> Column:
    """Extract the article text from a full HTML page. Null, empty and boilerplate-only pages give an empty string."""

    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_text, pages.to_pylist()), pa.string())

    return apply_blockwise(extract_articles, "string", sanitize_text(html))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's ``main_text`` as ``text`` and its length in code points as ``n_chars``.

    Existing columns with these names are replaced. All rows are preserved, including duplicates. Time and memory
    are linear in page size, regardless of nesting depth.
    """
    return pages.withColumn("text", main_text(html)).withColumn(
        "n_chars", length("text").cast("long")
    )
