"""Heuristic signals from an element's tag, role, class, id and text, used as inputs to tree scoring."""

import itertools
import re
from enum import IntEnum
from typing import NamedTuple

from fairtally.llm.html_tree import HEADINGS, Element

# Tags whose content is not extracted as text, and the tags and ARIA roles that mark boilerplate.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class and id keywords for reader comments, for boilerplate in general, and those that could also be an article's topic.
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline consent cookie cookies"
    " copyright disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay"
    " pager pagination popup promo related share sharing sidebar signup sponsor sponsored subscribe tags toolbar topbar"
    " widget".split()
)
AMBIGUOUS_WORDS = frozenset(
    "advertising discussion foot popular rail recommended side social trending".split()
)
# Keywords that indicate article content, site-wide elements, and generic containers or layout positions.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
SITE_WORDS = frozenset("global main site".split())
CONTAINER_WORDS = (
    ARTICLE_WORDS
    | SITE_WORDS
    | frozenset(
        "area articles bar block bottom box buttons col column container form icons inline inner item items js label left"
        " links list message outer page panel posts primary reader right secondary section slot stories thread title top"
        " unit user wrap wrapper".split()
    )
)
# Words allowed in the title of a comment thread, as in "Leave a reply".
THREAD_TITLE_WORDS = COMMENT_WORDS | frozenset(
    "a add all leave no one post reader readers user your".split()
)
# Leading words that distinguish an article's section label from a commenter's name.
SECTION_WORDS = frozenset(
    "answer chapter example exercise note option part question rule section step tip".split()
)
# Ad slot captions, and the classes of screen-reader-only text.
ADVERT_LABELS = frozenset(
    "ad ads advert advertisement advertisements sponsored".split()
)
OFF_SCREEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
# In a class name, the words after one of these describe a state or a topic.
MODIFIER_WORDS = frozenset("category has is no tag topic with without".split())

_SUSPECT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_MAX_LABEL_CHARS = 60
_TABLE_HEAD_TAGS = frozenset("caption th thead tr".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class BoilerplateLevel(IntEnum):
    """Strength of the evidence that an element is boilerplate. Two weak signals count as one strong signal."""

    NONE = 0
    WEAK = 1
    STRONG = 2


class ElementSignals(NamedTuple):
    """Content and boilerplate signals for one element.

    ``is_landmark`` means that its tag or role marks it as article content. ``is_header`` means that it is rated as
    strong boilerplate solely because it is a header.
    """

    doubt: BoilerplateLevel
    words: frozenset[str]
    is_landmark: bool
    is_main: bool
    is_header: bool

    @property
    def speak_for_article(self) -> bool:
        return self.is_landmark or not ARTICLE_WORDS.isdisjoint(self.words)


class TextBlock(NamedTuple):
    text: str
    holder: Element
    link_share: float

    @property
    def points(self) -> float:
        n_commas = sum(map(self.text.count, ",،、，"))
        return min(len(self.text) / 25, 1) * (1 + n_commas + len(self.text) / 100)

    @property
    def is_heading(self) -> bool:
        return self.holder.tag in HEADINGS

    @property
    def is_label(self) -> bool:
        """Whether the text is a short label, such as a name or date, rather than a sentence."""
        return len(self.text) <= _MAX_LABEL_CHARS and (
            self.text[-1].isalnum() or self.text[-1] in ":)"
        )

    @property
    def is_paragraph(self) -> bool:
        return not (self.is_link or self.is_label or self.is_heading)

    @property
    def is_link(self) -> bool:
        return self.link_share >= 0.5

    @property
    def is_advert_label(self) -> bool:
        return (
            self.holder.tag == "div"
            and self.is_label
            and self.text.lower() in ADVERT_LABELS
        )


def is_unread(element: Element) -> bool:
    """Return whether the element is hidden or has a tag whose text is ignored."""
    attributes = element.attributes
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden = hidden or not OFF_SCREEN_CLASSES.isdisjoint(
        attributes.get("class", "").split()
    )
    return (
        element.tag in IGNORED_TAGS
        or hidden
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def name_words(name: str) -> frozenset[str]:
    words = map(str.lower, _NAME_WORD.findall(name))
    return frozenset(
        itertools.takewhile(lambda word: word not in MODIFIER_WORDS, words)
    )


def is_comments_heading(title: str) -> bool:
    """Return whether a title only introduces a comment section."""
    words = frozenset(map(str.lower, _NAME_WORD.findall(title)))
    return words <= THREAD_TITLE_WORDS and not COMMENT_WORDS.isdisjoint(words)


def is_section_label(label: str) -> bool:
    """Return whether a label marks a section, such as "Step 2" or "2. Mixing"."""
    first_word = label.split(maxsplit=1)[0]
    return (
        first_word.rstrip(":").lower() in SECTION_WORDS
        or first_word[-1] == "."
        and first_word[:-1].isdigit()
    )


_NO_SIGNALS = ElementSignals(BoilerplateLevel.NONE, frozenset(), False, False, False)


def _classify_name_words(words: frozenset[str], may_be_topic: bool) -> BoilerplateLevel:
    """``comment-list`` names furniture, whereas ``comments-open`` and ``side-effects`` only mention some."""
    if _SUSPECT_WORDS.isdisjoint(words):
        return BoilerplateLevel.NONE
    is_unambiguous = words - CONTAINER_WORDS <= _SUSPECT_WORDS and not (
        may_be_topic and words - {"section"} <= AMBIGUOUS_WORDS
    )
    return BoilerplateLevel.STRONG if is_unambiguous else BoilerplateLevel.WEAK


def extract_signals(element: Element) -> ElementSignals:
    get_attr = element.attributes.get
    tag = element.tag
    parent_tag = element.parent and element.parent.tag
    # Classes inside code are for syntax highlighting, and a footer inside a quotation is its attribution.
    is_quoted = (
        parent_tag in ("code", "pre")
        or tag == "footer"
        and parent_tag in ("blockquote", "figure")
    )
    if is_quoted or not (
        element.attributes or tag in BOILERPLATE_TAGS or tag in ("article", "main")
    ):
        return _NO_SIGNALS
    classes, id_words = list(
        map(name_words, get_attr("class", "").split())
    ), name_words(get_attr("id", ""))
    if tag in HEADINGS or tag in _TABLE_HEAD_TAGS:
        classes = [name - {"header"} for name in classes]
    if tag in HEADINGS:
        # A heading's id is derived from its text, so it says nothing about page structure.
        id_words = frozenset()
    words = id_words.union(*classes)
    role = get_attr("role") or get_attr("itemprop")
    is_main = "main" in (tag, role)
    is_landmark = is_main or "article" in (tag, role) or role == "articleBody"

    level = max(
        [
            _classify_name_words(id_words, True),
            *(_classify_name_words(name, tag == "section") for name in classes),
        ]
    )
    if level is BoilerplateLevel.WEAK and (
        is_landmark
        or any(name and name <= ARTICLE_WORDS for name in (id_words, *classes))
    ):
        level = BoilerplateLevel.NONE
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        level = BoilerplateLevel.STRONG
    reasons = (
        words & _SUSPECT_WORDS | {tag} & BOILERPLATE_TAGS | {role} & BOILERPLATE_ROLES
    )
    return ElementSignals(
        level,
        words,
        is_landmark,
        is_main,
        level is BoilerplateLevel.STRONG and reasons == {"header"},
    )
