"""Tests for main-text extraction. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, data_dir, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    load_test_table,
    make_text,
    with_conflicting_columns,
)
from txnsentry.llm import queries
from txnsentry.llm.html_outline import parse_outline
from txnsentry.llm.page_pruning import NodeImportance, prune_page
from txnsentry.llm.style_tree import THRESHOLD, extract_main_text, build_site_style_tree

SCHEMA = "page_id bigint, url string, html string"


def extract_single_page(source: str) -> str:
    """Extract the main text of a page, treating it as the only page on its site."""
    page = parse_outline(source)
    return prune_page(
        page, [NodeImportance(1, 1.0, 1.0)] * len(page.elements), THRESHOLD
    )


def unmarked_page(number: int) -> tuple[str, str]:
    """Return the HTML and article text of a page with no semantic markup separating template from article."""
    parts = [
        make_text(number, 5),
        make_text(100 + number, 50),
        make_text(200 + number, 4),
    ]
    article = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*parts)
    boilerplate = f"<p>{make_text(-1000, 120)}</p><p>{make_text(-2000, 120)}</p><div>{make_text(300 + number, 45)}</div>"
    return (
        f"<div>{boilerplate}</div><div>{article}</div><div>{make_text(-3000, 90)}</div>",
        " ".join(parts),
    )


def test_query_extracts_article_from_every_page(spark):
    def extract_article(source: str) -> str:
        article_html = source[source.index("<article>") : source.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in load_test_table("pages").itertuples()
    ]
    assert rows(queries.main_text(spark, data_dir("sf0.01"))) == sorted(expected)


def test_detecting_unmarked_template_requires_other_pages_from_same_host(
    spark, many_partitions
):
    sources, articles = zip(*map(unmarked_page, range(7)))
    records = [
        (n, f"http://{'lonely' if n == 6 else 'site'}.test/{n}", source)
        for n, source in enumerate(sources)
    ]
    *same_host_rows, (_, single_page_text) = rows(
        extract_main_text(spark.createDataFrame(records, SCHEMA)), "page_id", "text"
    )
    assert same_host_rows == list(enumerate(articles[:6]))
    assert make_text(-1000, 120) in single_page_text


def test_node_importance_is_entropy_over_distinct_pages(spark):
    tags = ["p", "p", "ul", "ol"]
    sources = [
        f"<div>same</div><section>own {n}<{tag}></{tag}></section>"
        for n, tag in enumerate(tags)
    ]
    pages_df = spark.createDataFrame(
        [(0, "http://a.test/", source) for source in sources * 2], SCHEMA
    )
    layout_entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    actual = rows(
        build_site_style_tree(pages_df).filter("n_pages = 4"), "presentation", "content"
    )
    assert_same_rows(actual, [(0.0, 1.0), (0.0, 0.0), (layout_entropy, 1.0)])


def test_preserves_article_in_duplicate_and_near_duplicate_pages(spark):
    texts = [
        f"{make_text(0, 200)} {make_text(number % 9 + 1, 3)}" for number in range(30)
    ]
    sources = [
        f"<article><p>{make_text(0, 200)}</p><p>{make_text(number % 9 + 1, 3)}</p></article>"
        for number in range(30)
    ]
    pages_df = spark.createDataFrame(
        [(n, "http://a.test/", source) for n, source in enumerate(sources)], SCHEMA
    )
    assert rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(texts)
    )


def test_removes_marked_boilerplate_from_single_page():
    page = f"""<html><head><title>Tab</title><style>p {{}}</style></head><body><div class="page has-sidebar">
        <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieNotice">{make_text(1, 60)}</div>
        <main><article><header><h1>Title</h1></header><p>First <a href="/x">link</a>.</p>
        <div class="ad-slot">{make_text(2, 60)}</div><ul><li>item<li><a href="/y">elsewhere</a></ul>
        <form><label>Mail</label>Sign up</form><p>Last.</p><article><p>{make_text(3, 300)}</p></article></article>
        <section><p>{make_text(4, 300)}</p></section></main><aside>{make_text(5, 60)}</aside><footer>End</footer></div>"""
    assert extract_single_page(page) == "Title First link. item Last."


def test_unmarked_article_includes_matching_sibling_but_excludes_unmarked_comments():
    page = f"""<div class="a"><h1>Title</h1><p>{make_text(1, 60)}</p></div><div class="b">Buy {make_text(2, 8)}</div>
        <div class="a"><p>Short end.</p></div><div class="c"><div><p>{make_text(3, 90)}</p></div></div>"""
    assert extract_single_page(page) == f"Title {make_text(1, 60)} Short end."


def test_headings_and_tables_are_kept_or_pruned_with_their_content(spark):
    def make_page(n: int) -> tuple[str, str]:
        title = make_text(n, 5)
        lead = make_text(10 + n, 80)
        body = make_text(20 + n, 40)
        value = make_text(30 + n, 6)
        source = f"""<article><h1>{title}</h1><p>{lead}</p><div><h4>Tell a friend</h4></div><h2>Results</h2>
            <table><tr><th>Name<th>Value<tr><td>Size<td>{value}</table><h2>Outlook</h2><p>{body}</p>
            <table class="hours"><tr><td>Open<td>all day</table><h3>More on {title}</h3>
            <ul><li><a href="/">{make_text(40 + n, 6)}</a></ul><h3>{n} replies</h3><form>Reply</form></article>"""
        return source, f"{title} {lead} Results Name Value Size {value} Outlook {body}"

    sources, articles = zip(*map(make_page, range(9)))
    pages_df = spark.createDataFrame(
        [(n, "http://a.test/", source) for n, source in enumerate(sources)], SCHEMA
    )
    assert rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(articles)
    )


@pytest.mark.parametrize(
    ("frame", "post"),
    [
        ("<div class='a'>{}</div>{}", "<div class='b'><b>{}</b><p>{}</p></div>"),
        ("<main>{}<section>{}</section></main>", "<div><div>{}</div><p>{}</p></div>"),
        (
            "<div class='a'>{}</div><div class='b'><ol>{}</ol></div>",
            "<li><p>{}</p><p>{}</p>",
        ),
    ],
    ids=["beside the article", "within main", "in a list that outweighs the article"],
)
def test_removes_unmarked_comments(frame, post):
    comments_html = "".join(
        post.format(f"{name} wrote:", make_text(n + 2, 200))
        for n, name in enumerate(["Ada", "Bo", "Ada"])
    )
    assert (
        extract_single_page(
            frame.format(f"<h1>Title</h1><p>{make_text(1, 60)}</p>", comments_html)
        )
        == f"Title {make_text(1, 60)}"
    )


@pytest.mark.parametrize(
    ("wrapper", "tag", "labels"),
    [
        ("main", "div", ["Step 1", "Step 2"]),
        ("main", "h2", ["Ada", "Bo"]),
        ("article", "div", ["Ada", "Bo"]),
    ],
    ids=["numbered steps", "headed sections", "an interview"],
)
def test_labelled_article_sections_are_not_treated_as_comments(wrapper, tag, labels):
    sections_html = "".join(
        f"<div><{tag}>{label}</{tag}><p>{make_text(2, 30)}</p></div>"
        for label in labels
    )
    expected = " ".join(
        [
            "Title",
            make_text(1, 60),
            *[f"{label} {make_text(2, 30)}" for label in labels],
        ]
    )
    assert (
        extract_single_page(
            f"<{wrapper}><h1>Title</h1><p>{make_text(1, 60)}</p>{sections_html}</{wrapper}>"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain \n\t text", "plain text"),
        ("<p>a&amp;lt; &#233;&#x1F600; &copy 1 < 2</p>", "a&lt; é\U0001f600 © 1 < 2"),
        ("<p>in<b>side</b><br>next<p>open", "inside next open"),
        (
            "<P title='a>b'>kept<SCRIPT>'</p>'</script ><!-- <p>no --></p><script>unclosed",
            "kept",
        ),
        (
            "<p>seen<span hidden>un<span>seen</span></span> too</p><p style='display: none'>no</p>",
            "seen too",
        ),
        ("<div><button>never closed</div></span></table><p>after</p>", "after"),
        ("<form><h1>Whole</h1><p>page in a form</p></form>", "Whole page in a form"),
        ("<nav>menu</nav><article></article><div class=ad>buy</div>", ""),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>start</p>" + "<a x='" * 50_001, "start"),
    ],
    ids=range(11),
)
def test_extracts_expected_text_from_malformed_html(source, text):
    assert extract_single_page(source) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <article> </article> <nav> <svg> <h1> <a/href=x> < > <!-- &# x".split()
HTML_FRAGMENTS += ["<h2>", "</h2>", "<table>", "</table>", "<main>", make_text(0, 20)]


@settings(deadline=None, derandomize=True, database=None)
@for_all(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_extraction_handles_arbitrary_html_fragments(fragments):
    text = extract_single_page("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = make_text(0, 100_000)
    records = [
        (1, None, None),
        (None, "x", ""),
        (2, None, "<p>a</p>"),
        (2, None, "<p>a</p>"),
        (3, "http://h", long_text),
    ]
    pages_df = spark.createDataFrame(records, SCHEMA)
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", pages_df.url)
    )
    assert rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, long_text),
    ]
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
