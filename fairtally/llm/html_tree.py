"""Parse possibly malformed HTML into a tree of elements and the text fragments between their tags."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Block elements end a run of text, void elements have no end tag, and raw text elements contain no markup.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag implicitly closes an open element in the first tuple, unless one in the second was opened after it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Matches a comment, declaration or tag. Unterminated markup consumes the rest of the page, keeping matching linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``index`` is its position in document order; its descendants have the indices up to ``last``."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    index: int
    last: int = 0

    @property
    def make(self) -> tuple[str, str | None]:
        """The tag and class, which elements rendered from the same template share."""
        return self.tag, self.attributes.get("class")

    def holds(self, other: "Element") -> bool:
        return self.index <= other.index <= self.last


@dataclass
class Fragment:
    """Decoded text between two tags. Fragments with the same ``block`` number form one paragraph of ``holder``."""

    text: str
    element: Element
    holder: Element
    block: int
    linked: bool


class Page:
    """A parsed page: its ``elements``, starting with the body, and its text ``fragments``, both in document order.

    A single ``<br>`` counts as whitespace, and two in a row end a block.
    """

    def __init__(self, source: str) -> None:
        body = Element("body", {}, None, 0)
        self.elements, self.fragments = [body], []
        self._stack = [body]
        self._holders = [body]
        self._open = defaultdict(list)
        self._block, self._after_break = 0, False

        position = int(source.startswith("﻿"))
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position, (closing, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in ("", "html", "head", "body"):
                continue
            if tag == "br":
                self._add_break()
            elif closing:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(source, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(source[position:])
        for element in self._stack:
            element.last = len(self.elements) - 1

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            in_link = any("href" in link.attributes for link in self._open["a"])
            self.fragments.append(
                Fragment(text, self._stack[-1], self._holders[-1], self._block, in_link)
            )
            self._after_break &= text.isspace()

    def _add_break(self) -> None:
        self._block += self._after_break
        self._add_text(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            container = self._holders[-1]
            if (
                container.tag == "p"
                or container.tag in HEADINGS
                and (tag == "p" or tag in HEADINGS)
            ):
                self._close(container)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (
                innermost := self._latest(*tags_to_close, *scope_tags)
            ) and innermost.tag in tags_to_close:
                self._close(innermost)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parsed_attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element = Element(tag, parsed_attributes, self._stack[-1], len(self.elements))
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag].append(element)
        if tag in BLOCK_TAGS:
            self._holders.append(element)

    def _end(self, tag: str) -> None:
        self._block += tag == "p"
        element = self._latest(*HEADINGS) if tag in HEADINGS else self._latest(tag)
        if element:
            self._close(element)

    def _latest(self, *tags: str) -> Element | None:
        innermost = (self._open[tag][-1] for tag in tags if self._open[tag])
        return max(innermost, key=lambda element: element.index, default=None)

    def _close(self, element: Element) -> None:
        """Close ``element`` and any descendants that are still open."""
        while self._stack[-1].index >= element.index:
            closed = self._stack.pop()
            closed.last = len(self.elements) - 1
            self._open[closed.tag].pop()
            if closed.tag in BLOCK_TAGS:
                self._holders.pop()
                self._block += 1
