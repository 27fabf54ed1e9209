"""Tests for HTML parsing, tree alignment and boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemcast.llm import queries
from redeemcast.llm.articles import extract_article
from redeemcast.llm.html_extraction import extract_main_text
from redeemcast.llm.html_tree import serialize, parse_page, deserialize_page
from redeemcast.llm.wrappers import (
    TemplateNode,
    SiteTemplate,
    merge_templates,
    match,
    serialize_template,
    build_page_template,
    unpack_slots,
)
from redeemcast.session import create_literal_df
from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_article_texts(*pages: str) -> list[str]:
    parsed_pages = [deserialize_page(serialize(parse_page(page))) for page in pages]
    template = SiteTemplate(
        unpack_slots(
            serialize_template(
                merge_templates(build_page_template(page)[0] for page in parsed_pages)
            )
        )
    )
    return [extract_article(page, template).text for page in parsed_pages]


def make_article(seed: int) -> list[str]:
    return [
        prose(seed * 10 + index, 4 + 30 * bool(index)) for index in range(2 + seed % 4)
    ]


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    title, *paragraphs = make_article(seed)
    promo_html = "<div><b>Only today</b></div>" if seed % 2 else ""
    return (
        f"<div>{prose(-1000, 200)}</div>{promo_html}<div><div>{prose(seed + 500, 6)}</div></div>"
        f"<div><h2>{title}</h2><p>Follow us for more<p>{'<p>'.join(paragraphs)}</div>"
        "<div>Printed on recycled pixels</div>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;\n\t b&#33; <b>un</b>split<br>next<p>last",
            "a & b! unsplit next last",
        ),
        (f"<![odd]><p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- c --><p>x',
            "x",
        ),
        (
            "<nav>a</nav><header>b</header><p>x</p><aside>c</aside><form>d</form><footer>e",
            "x",
        ),
        (
            '<div class="cookieNotice">a</div><p>x <span class="ad"><span>b</span>c</span> y',
            "x y",
        ),
        (
            '<p hidden>a</p><p style="display: none">b</p><div role="banner">c</div>x',
            "x",
        ),
        (
            "<article><header><h1>t</h1></header>x<div id=comments>long talk</div></article>",
            "t x",
        ),
        ('<form><div class="sidebar-layout"><main><p>x</p></main></div></form>', "x"),
        (
            "<div><a href=a>Home</a> | <a href=b>About</a></div><p>see <a href=c>it</a>",
            "see it",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</article>",
            "a b c d e",
        ),
        ("<div>x " * 3000, " ".join("x" * 3000)),
        (
            "<main><h1>t</h1><article>the body</article><div>x</div></main>",
            "t the body",
        ),
        (
            '<div><div class="entry-header"><h2>t</h2></div><p>the body</div>',
            "t the body",
        ),
        ('<p>1 < 2 <a href="cut off', "1 < 2"),
        ("<p>x" + "<!--" * 100_000, "x"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(16),
)
def test_extracts_single_page_using_markup(page, text):
    assert extract_article_texts(page) == [text]


def test_treats_constant_nodes_as_boilerplate_and_varying_nodes_as_content():
    pages = [make_non_semantic_page(seed) for seed in range(8)]
    assert extract_article_texts(*pages) == [
        " ".join(make_article(seed)) for seed in range(8)
    ]
    assert prose(-1000, 200) in extract_article_texts(pages[3])[0]


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        ('<article class="post comments-open"><h2>{0}</h2><p>{1}</article>', "{0} {1}"),
        (
            '<article><h1>{0}</h1><section id="related-work"><p>{1}</section></article>',
            "{0} {1}",
        ),
        (
            '<article><p>{0} <span class="share-price">42</span> {1}</article>',
            "{0} 42 {1}",
        ),
        ("<form><nav>Home</nav><div><h2>{0}</h2><p>{1}</div></form>", "{0} {1}"),
        (
            "<article><p>{0}<ul><li><a href=a>{1}</a><li><a href=b>{2}</a></article>",
            "{0} {1} {2}",
        ),
        ("<article><h1>{0}</h1><p>{1}<article><p>{2}</article></article>", "{0} {1}"),
        (
            '<article><p>{0}</p><div class="reader-comments"><p>{1}</div></article>',
            "{0}",
        ),
        ("<main><h1>{0}</h1><section id=cookies><p>{1}</section></main>", "{0} {1}"),
        ('<div class="right-sidebar"><div><h2>{0}</h2><p>{1}</div></div>', "{0} {1}"),
        (
            "<article><div><a href=a>{0}</a></div><h2>Notes</h2><p>{1}</article>",
            "{0} Notes {1}",
        ),
    ],
)
@pytest.mark.parametrize("count", [1, 20])
def test_keeps_article_and_drops_comments_despite_misleading_markup(
    layout, text, count
):
    page_parts = [
        [prose(3 * seed + part, 12) for part in range(3)] for seed in range(count)
    ]
    pages = (f"{layout.format(*parts)}<footer>Imprint</footer>" for parts in page_parts)
    assert extract_article_texts(*pages) == [
        text.format(*parts) for parts in page_parts
    ]


def test_removes_unmarked_rotating_ad_inside_article():
    pages = [
        f"<article><p>{prose(seed)}<div>{prose(-seed % 3 + 900, 9)}</div><p>end {seed}</article>"
        for seed in range(12)
    ]
    assert extract_article_texts(*pages) == [
        f"{prose(seed)} end {seed}" for seed in range(12)
    ]


@pytest.mark.parametrize("depth", [50, 5000])
def test_nesting_depth_does_not_affect_extracted_text(depth):
    page = "<div>Site menu</div><article><h1>T</h1><p>story text</article><div>imprint</div>"
    assert extract_article_texts(*["<div>" * depth + page] * 2) == ["T story text"] * 2


@pytest.mark.parametrize("width", [4, 130])
def test_tree_matching_finds_brute_force_optimum(width):
    rng = random.Random(width)

    def make_forest(size: int, depth: int) -> list[TemplateNode]:
        child_lists = (
            make_forest(rng.randrange(4), depth - 1) if depth else []
            for _ in range(size)
        )
        return [
            TemplateNode(rng.choice("abc"), children=children)
            for children in child_lists
        ]

    @cache
    def count_max_matches(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        match_counts = [
            count_max_matches(left[1:], right),
            count_max_matches(left, right[1:]),
        ]
        if left[0].label == right[0].label:
            child_matches = count_max_matches(
                tuple(left[0].children), tuple(right[0].children)
            )
            match_counts.append(
                1 + child_matches + count_max_matches(left[1:], right[1:])
            )
        return max(match_counts)

    left, right = (
        TemplateNode("body", children=make_forest(width, 2)) for _ in range(2)
    )
    pairs = match(left, right)
    assert (
        len(pairs) == len(set(pairs.values())) == count_max_matches((left,), (right,))
    )
    for node, matched_node in pairs.items():
        child_indices = [
            matched_node.children.index(pairs[child])
            for child in node.children
            if child in pairs
        ]
        assert node.label == matched_node.label and child_indices == sorted(
            child_indices
        )


def test_duplicate_articles_and_shared_lines_are_not_boilerplate():
    base_article = make_article(3)
    articles = [base_article] * 6 + [[*base_article[:-1], "edited"]]
    articles += [[*make_article(seed), "Thanks"] for seed in (5, 6)]
    pages = [
        f"<div>visitor {index}</div><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
        for index, (title, *paragraphs) in enumerate(articles)
    ]
    assert extract_article_texts(*pages) == [" ".join(blocks) for blocks in articles]


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a <![ <!-- <nav> <h1> &# x".split()
        )
    )
)
def test_malformed_html_parses_and_round_trips_through_serialization(fragments):
    tree = parse_page("".join(fragments))
    assert deserialize_page(serialize(tree)) == tree
    assert (
        extract_article_texts(*["".join(fragments)] * 5)
        == extract_article_texts("".join(fragments)) * 5
    )


def get_article_element_text(page: str) -> str:
    markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def test_extracts_articles_without_semantic_tags_or_attributes(spark, medium_dir):
    pages_df = queries.read_table(spark, medium_dir, "pages")
    generic_html = F.regexp_replace(
        "html", r"<(/?)(article|aside|footer|header|main|nav)\b", "<$1div"
    )
    non_semantic_df = pages_df.withColumn(
        "html", F.regexp_replace(generic_html, ' (class|id|role)="[^"]*"', "")
    )
    actual = extract_main_text(non_semantic_df).select("page_id", "text").collect()
    assert dict(actual) == {
        page.page_id: get_article_element_text(page.html) for page in pages_df.collect()
    }


def test_page_articles_query_returns_exact_article_text(spark, medium_dir):
    pages = queries.read_table(spark, medium_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, get_article_element_text(page.html)) for page in pages
    ]
    actual_df = queries.page_articles(spark, medium_dir)
    actual = actual_df.collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*row, len(row[2])) for row in expected
    )
    assert sum(row.template_blocks for row in actual) > len(actual)
    assert (
        get_executed_plan(actual_df)
        .split("\n+- == Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_learns_template_for_large_host_split_across_partitions(
    spark, fixed_partitions
):
    rows = [
        (seed, f"https://Big.example/{seed}", make_non_semantic_page(seed))
        for seed in range(400)
    ]
    actual = extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA))
    actual = actual.select(
        "page_id", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert all(row.text == " ".join(make_article(row.page_id)) for row in actual)
    assert len(actual) == 400 and len({row.task for row in actual}) >= 4


def test_single_page_slices_use_host_template(spark):
    rows = [
        (seed, f"//site.example/{seed}", make_non_semantic_page(seed))
        for seed in range(130)
    ]
    pages_df = create_literal_df(spark, rows, PAGE_SCHEMA)
    expected = {seed: " ".join(make_article(seed)) for seed in range(130)}
    assert (
        dict(extract_main_text(pages_df, 1).select("page_id", "text").collect())
        == expected
    )
    # Without a host to group pages by, boilerplate cannot be distinguished from article text.
    rows_without_host = extract_main_text(
        pages_df.withColumn("url", F.lit(""))
    ).collect()
    assert not any(row.text == expected[row.page_id] for row in rows_without_host)


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [prose(seed, 5) for seed in range(10_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (3, "http://b.example/", "<p>twice"),
        (3, "http://b.example/", "<p>twice"),
        (4, None, "<div>shared</div><p>one"),
        (None, "no address", "<div>shared</div><p>😀"),
        (6, "http://c.example/", "<p>" + "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    expected_texts = [
        "shared 😀",
        "",
        "",
        "twice",
        "twice",
        "shared one",
        " ".join(paragraphs),
    ]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
