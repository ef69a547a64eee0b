"""Tests for main-text extraction across a range of page layouts, using synthetic HTML."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtally.llm.html_signs import BoilerplateLevel
from fairtally.llm.html_text import (
    PARAGRAPH_TAGS,
    ScoredTree,
    article_text,
    extract_main_text,
)
from fairtally.llm.html_tree import Element, Page
from fairtally.llm.queries import page_texts
from tests.llm.corpus import prose, make_df, read_sample_rows
from tests.support import to_multiset

LINES = [
    "The title",
    *(f"{prose(n, 25)}, {prose(n + 9, 20)}." for n in range(4)),
    "Yes.",
]
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES[1:]]
BODY = "".join(PARAGRAPHS)
STORY = f"<h1>{LINES[0]}</h1>{BODY}"
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 6)}, more</a></li>' for n in range(30))
FILLER_HTML = f"<p>{prose(20, 60)}, {prose(21, 60)}, really.</p>" * 6
POSTS = "".join(
    f'<div class="c7"><b>Reader {n}</b><p>{prose(n + 30, 90)}, no, yes.</p></div>'
    for n in range(9)
)
HEADLINE = f"<h1>{LINES[0]}</h1>"
TEASERS = "".join(
    f'<div><h4><a href="/{n}">Story {n}</a></h4><p>{prose(n, 40)}, too.</p></div>'
    for n in range(3)
)

LAYOUTS = {
    "nameless posts beside": f'<main><div class="a1">{STORY}</div><div class="b2"><h3>Replies</h3>{POSTS}</div></main>',
    "nameless posts inside": f"<article>{STORY}{POSTS}</article>",
    "nameless notice": f'<div class="x"><p>{prose(1, 30)}, {prose(2, 9)}.</p></div><div class="y">{STORY}</div>',
    "headline in a box": f'<div><div class="entry-header"><h1>{LINES[0]}</h1>By me</div><div>{BODY}</div></div>',
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{STORY}</article>"
    f"<aside>{FILLER_HTML}</aside></main><footer>{FILLER_HTML}</footer>",
    "named boxes": f'<div id="siteHeader">Site</div><div class="wrap has-sidebar"><div class="post">{STORY}</div>'
    f'<div class="side-bar">{FILLER_HTML}</div></div><div class="cookie_notice">{FILLER_HTML}</div>',
    "nameless boxes": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div>All rights reserved.</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>All rights reserved.</table>",
    "long comments": f'<div class="entry">{STORY}</div><div id="comments"><article>{FILLER_HTML}</article></div>',
    "nameless comments": f"<article>{STORY}</article><section><div>{FILLER_HTML[:len(FILLER_HTML) // 3]}</div></section>",
    "furniture inside": f'<article><h1>{LINES[0]}</h1><div class="ad-slot">Buy, buy</div>{BODY}<ul>{LINKS}</ul>'
    f'<form><p>Sign up</p><input></form><p hidden>Secret</p><section class="comments">{FILLER_HTML}</section></article>',
    "split by an advert": f'<div><h1>{LINES[0]}</h1><div class="part">{"".join(PARAGRAPHS[:4])}</div>'
    f'<div class="advert">Buy</div><div class="part">{PARAGRAPHS[4]}</div></div><div>Imprint</div>',
    "sections": f"<article><h1>{LINES[0]}</h1><section><div>"
    f"{'</div></section><section><div>'.join(PARAGRAPHS)}</article>",
    "paragraphs in boxes": f"<div><h1>{LINES[0]}</h1><div>{'</div><div>'.join(LINES[1:])}</div></div><ul>{LINKS}</ul>",
    "bare": STORY,
    "box named for its layout": f'<div class="sidebar-right"><div>{STORY}</div><aside>{FILLER_HTML}</aside></div><div>Us',
    "article named for its comments": f'<article class="post comments-open">{STORY}</article><div>Imprint</div>',
    "unclosed": f"<BODY><DIV CLASS=content><H1>{LINES[0]}<P><B>{'<P>'.join(LINES[1:])}",
    "line breaks": f"<div>{'<br> <br/>'.join(LINES)}</div><div><ul>{LINKS}</ul></div>",
    "page in a form": f'<form><nav>{LINKS}</nav><div class="content">{STORY}</div></form>',
    "page in a named box": f'<div class="sidebar-layout"><main>{STORY}</main><aside>{FILLER_HTML}</aside></div>Imprint',
    "scripts": f'<title>T</title><script>a = "<p>x</p>"</script><STYLE>p {{}}</STYLE>'
    f"<!-- <p>y</p> --><div>{STORY}</div>",
    "headline in a header": f"<article><header><h1>{LINES[0]}</h1><p>By me</p></header>"
    f"{BODY}<footer>Tags</footer></article>",
    "article named for its topic": f'<article class="post topic-social-policy"><h2>{LINES[0]}</h2>{BODY}</article>',
    "page named for its header": f'<div class="site header-fixed"><nav>{LINKS}</nav><div><h2>{LINES[0]}</h2>{BODY}'
    f'</div><div id="comments">{FILLER_HTML}</div></div><div>Imprint</div>',
    "box named for its comments": f'<div class="post comments-open"><h2>{LINES[0]}</h2>{BODY}</div><div>Imprint</div>',
    "sections named for their subjects": f'<article><h1>{LINES[0]}</h1>{PARAGRAPHS[0]}<section id="discussion">'
    f'{PARAGRAPHS[1]}</section><section id="side-effects">{PARAGRAPHS[2]}</section>'
    f'<div id="related-work">{"".join(PARAGRAPHS[3:])}</div></article>',
    "lead and wrapped headline in a header": f"<article><header><div><h1>{LINES[0]}</h1></div><time>1 May</time>"
    f'{PARAGRAPHS[0]}</header>{"".join(PARAGRAPHS[1:])}</article>',
    "two weak signs": f'<article>{STORY}<div class="promo-spring"><p>{prose(1, 30)}.</p></div>'
    f'<section id="discussion">{POSTS}</section><div class="social-follow"><b>Follow us</b></div></article>',
    "replies under headings": f"<div>{STORY}</div><div><h3>9 replies</h3>{POSTS.replace('b>', 'h4>')}</div>",
    "doubted boxes at the fringe": f'<div class="cookie-law-info">{FILLER_HTML}</div>{STORY}'
    f'<div class="comments-feed"><h3>Join in</h3>{FILLER_HTML}</div>',
    "doubted box with a form": f'<article><h1>{LINES[0]}</h1>{PARAGRAPHS[0]}<div class="newsletter-cta"><h3>Join</h3>'
    f'{PARAGRAPHS[0]}<form></form></div>{"".join(PARAGRAPHS[1:])}</article>',
    "site name in a banner": f'<div class="banner"><h1>Site</h1><p>Our motto.</p></div><h2>{LINES[0]}</h2>{BODY}',
    "long side column": f'<div><div class="col">{STORY}</div><div id="side">{FILLER_HTML}</div></div>',
    "endless comments": f'<div>{STORY}</div><div class="comment-list">{FILLER_HTML * 200}</div>',
    "headline before the article": f"<main>{HEADLINE}<article>{BODY}</article></main>",
    "headline above a grid": f'<div>{HEADLINE}<div class="row"><div class="wide"><div>{BODY}</div></div>'
    f'<div class="narrow"><ul>{LINKS}</ul></div></div></div>',
    "headline in a nameless box": f'<div><div class="a"><h1>The <i>title</i></h1>By me</div>'
    f'<ul class="share">{LINKS}</ul><div itemprop="articleBody">{BODY}</div></div>',
    "lead in a box": f'<div>{HEADLINE}<div class="a">{PARAGRAPHS[0]}</div>'
    f'<div class="b">{"".join(PARAGRAPHS[1:])}</div></div>',
    "site name in a nameless box": f"<div><h1>Site</h1></div><article><h2>{LINES[0]}</h2>{BODY}</article>",
    "rows of a grid": f'{HEADLINE}<div class="row"><div class="a">{"".join(PARAGRAPHS[:2])}</div><ul>{LINKS}</ul></div>'
    f'<div class="row"><div class="a">{"".join(PARAGRAPHS[2:])}</div><ul>{LINKS}</ul></div>'
    f'<div class="row"><div class="a"><p>Made with care.</p></div><ul>{LINKS}</ul></div>',
    "one counted comment": f"<article>{STORY}<section><h3>1 comment</h3><b>Ann</b>{FILLER_HTML}</section></article>",
    "unsigned comments inside": f"<article>{STORY}<section><h2>Comments</h2><article>{FILLER_HTML}</article></section>",
    "unsigned comments beside": f"<div>{STORY}</div><div><h3>Reader comments (6)</h3>{FILLER_HTML}</div>",
    "nameless list of posts": f'<div>{STORY}</div><ol>{POSTS.replace("div", "li")}</ol>',
    "teasers": f'<div class="a">{STORY}</div><div class="b"><h3>More stories</h3>{TEASERS}</div>',
    "advert label": f"<article>{HEADLINE}<div><span>Advertisement</span></div>{BODY}</article>",
    "bare legal line": f"<div>{STORY}</div><p>Copyright 2020 Site. All rights reserved.</p>",
    "text for screen readers": f'<article>{HEADLINE}<span class="sr-only">Opens a menu</span>{BODY}</article>',
}
# Article sections that could be mistaken for reader comments or boilerplate.
SECTION_TEMPLATES = {
    "sections": "<section><h4>{0}</h4><p>{1}</p></section>",
    "steps": '<div class="step"><h4>{0}</h4><p>{1}</p></div>',
    "sections with headers": '<section><header><h2 class="section-header">{0}</h2></header><p>{1}</p></section>',
    "quotations": '<blockquote class="q"><p>{1}</p><cite>{0}</cite></blockquote>',
    "quotations with footers": "<blockquote><p>{1}</p><footer>{0}</footer></blockquote>",
    "code": '<div class="listing"><p>{1}</p><pre><span class="comment">{0}</span></pre></div>',
    "labelled parts": '<div class="q"><strong>{0}</strong><p>{1}</p></div>',
    "wrapped quotations": '<div class="pull"><blockquote><p>{1}</p><cite>Ann</cite></blockquote></div>',
    "boxes that end in lists": '<div class="a"><p>{1}</p><ul><li>one</li><li>two</li></ul></div>',
    "boxes that end in headings": '<div class="a"><p>{1}</p><h2>What comes next</h2></div>',
    "boxes that end in tables": '<div class="a"><p>{1}</p><table><tr class="header"><th>a<tr><td>1</table></div>',
    "lists with bold leads": "<ol>"
    + "<li><b>Be brief</b><p>{1}</p></li>" * 3
    + "</ol>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert article_text(LAYOUTS[layout]).split("\n") == LINES


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize("part", SECTION_TEMPLATES)
def test_preserves_repeated_article_sections(part, container):
    page = STORY + "".join(
        SECTION_TEMPLATES[part].format(f"Part {n}", f"{prose(n, 40)}.")
        for n in range(3)
    )
    assert article_text(f"<{container}>{page}</{container}>").split("\n") == re.findall(
        r">([^<]+)<", page
    )


@pytest.mark.parametrize("numbers", [("", "", ""), ("1. ", "2. ", "3. ")])
def test_preserves_section_titled_comments_among_similar_siblings(numbers):
    titles = map("".join, zip(numbers, ["Names", "Responses", "Comments"]))
    page = STORY + "".join(
        f"<section><h2>{title}</h2>{BODY}</section>" for title in titles
    )
    assert article_text(f"<article>{page}</article>").split("\n") == re.findall(
        r">([^<]+)<", page
    )


@pytest.mark.parametrize("menu", ["nav", "ul"])
def test_drops_site_heading_above_menu(menu):
    page = f"<div><h1>Site</h1><p>Our motto.</p></div><{menu}>{LINKS}</{menu}><article>{BODY}</article>"
    assert article_text(page).split("\n") == LINES[1:]


@pytest.mark.parametrize(
    "boxes", [POSTS, f"<div>{POSTS}</div>"], ids=["bare", "wrapped"]
)
def test_preserves_comment_like_blocks_between_paragraphs(boxes):
    page = STORY + boxes + BODY
    assert article_text(f"<article>{page}</article>").split("\n") == re.findall(
        r">([^<]+)<", page
    )


def test_preserves_sole_content_despite_boilerplate_class():
    assert (
        len(
            article_text(
                f'<div class="sidebar">{FILLER_HTML * 2}</div><div>Imprint</div>'
            ).split("\n")
        )
        == 12
    )


def random_markup(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.3:
        text = ", ".join(
            prose(rng.randrange(99), rng.randint(1, 12))
            for _ in range(rng.randint(1, 4))
        )
        return rng.choice(
            ["<p>{}.</p>", "<h2>{}</h2>", '<p><a href="/">{}</a> more</p>', "{}"]
        ).format(text)
    tag = rng.choice(
        ["div", "div", "div", "section", "article", "main", "aside", "blockquote"]
    )
    css_class = rng.choice(["", "", "", "content", "sidebar", "side-effects"])
    inner_html = "".join(
        random_markup(rng, depth - 1) for _ in range(rng.randint(1, 3))
    )
    return f'<{tag} class="{css_class}">{inner_html}</{tag}>'


def reference_score(page: Page, tree: ScoredTree, element: Element) -> float:
    def collect_blocks(node: Element, depth: int, weight: float) -> list[tuple]:
        subtree_blocks = [
            (block, depth, weight) for block in tree.blocks if block.holder is node
        ]
        for child in page.elements:
            if (
                child.parent is node
                and tree.doubts[child.index] != BoilerplateLevel.STRONG
            ):
                subtree_blocks += collect_blocks(
                    child, depth + 1, weight / 10 ** tree.doubts[child.index]
                )
        return subtree_blocks

    def get_levels_to_root(node: Element | None) -> list[BoilerplateLevel]:
        return (
            [tree.doubts[node.index], *get_levels_to_root(node.parent)] if node else []
        )

    blocks = collect_blocks(element, 0, 1)
    boilerplate_levels = get_levels_to_root(element)
    points = 0
    for (text, container, _), depth, weight in blocks:
        if 0 <= (distance := depth - (container.tag in PARAGRAPH_TAGS)) < 5:
            block_score = (
                min(len(text), 25) / 25 * (1 + text.count(",") + len(text) / 100)
            )
            points += weight * block_score / (1, 2, 6, 9, 12)[distance]
    if not points:
        return 0
    if element.tag == "article":
        points = 2 * points + 10
    elif element.tag == "main" or element.attributes.get("class") == "content":
        points = 1.25 * points + 1
    link_chars = sum(len(block.text) * block.link_share for block, *_ in blocks)
    score = (
        points
        * (1 - link_chars / sum(len(block.text) for block, *_ in blocks))
        / 10 ** boilerplate_levels.count(BoilerplateLevel.WEAK)
    )
    return (
        math.log10(
            (1 + score) / 31 ** boilerplate_levels.count(BoilerplateLevel.STRONG)
        )
        if BoilerplateLevel.STRONG in boilerplate_levels
        else score
    )


@pytest.mark.parametrize("seed", range(30))
def test_scores_match_recursive_reference(seed):
    page = Page(
        "".join(
            random_markup(random.Random(3 * seed + part), depth=7) for part in range(3)
        )
    )
    tree = ScoredTree(page)
    assert list(map(tree.score, page.elements)) == pytest.approx(
        [reference_score(page, tree, e) for e in page.elements]
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = '<p title="a > b">  Caf&eacute;&nbsp;&#x1F600; &amp;lt;\n\t<i>un</i>bro<a href=x>ken</a><br>1 < 2 </p>'
    assert article_text(page) == "Café 😀 &lt; unbroken 1 < 2"


def test_preserves_order_of_lists_quotes_and_tables():
    page = f"<div>{BODY}<ul><li>one<li>two</ul><blockquote>{FILLER_HTML}</blockquote><table><tr><td>a<td>b</table>end</div>"
    lines = article_text(page).split("\n")
    assert (
        lines[:7] == [*LINES[1:], "one", "two"]
        and lines[-3:] == ["a", "b", "end"]
        and len(lines) == 16
    )


def test_extracts_forum_thread_as_main_content():
    assert len(article_text(f"<h1>Topic</h1>{POSTS}").split("\n")) == 19


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<html></html>",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>",
        f"<ul>{LINKS}</ul>",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert article_text(page) == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<p>x",
        '<a b="',
        "<!--",
        "<",
        "<li><div>x",
        "&#9",
        "9",
        "<h1><b>x",
    ],
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    article_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall(r"</?\w+[^>]*>", "".join(LAYOUTS.values()))[::7],
                "x, y",
                " ",
                "<",
                "&",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(parts):
    text = article_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_null_long_and_duplicate_pages_and_column_collisions(spark):
    long_text = prose(1, 300_000)
    rows = [
        (None, None, 1),
        (2, "<p>😀", 1),
        (2, "<p>😀", 1),
        (3, f"<p>{long_text}", None),
    ]
    pages_df = make_df(spark, rows, "page_id long, html string, text int")
    expected = [
        (None, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, long_text, len(long_text)),
    ]
    assert to_multiset(extract_main_text(pages_df).drop("html")) == to_multiset(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_texts_match_article_elements(spark, sample):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_expected_text(row["html"]))
        for row in read_sample_rows(sample, "pages")
    ]
    assert to_multiset(page_texts(spark, sample)) == to_multiset(
        (*row, len(row[2])) for row in expected
    )
