"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratebook.llm.html_extraction import (
    LAYOUT_PAGES,
    extract_main_text,
    fit_extractor,
    generate_layout_pages,
)
from ratebook.llm.page_features import PageBatch
from ratebook.llm.page_tree import parse_page
from ratebook.llm.tree_field import Forest, TreeField
from tests.compare import sort_rows, collect_sorted_rows

FIRST_PARAGRAPH = "The council voted on Tuesday to rebuild the old bridge, which has been closed since the spring floods."
SECOND_PARAGRAPH = "Work is to begin in March and should take about two years, according to the engineers in charge."
BOILERPLATE = "This sentence is long enough to pass for an article, but it belongs to the furniture of the page."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Culture")
)
ARTICLE_HTML = f"<h1>Bridge to return</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Bridge to return\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
PAGES = {
    "semantic": f"""<header><h1><a href="/">The Daily</a></h1><p>{BOILERPLATE}</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<aside><p>{BOILERPLATE}</p></aside><footer>{BOILERPLATE}</footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{BOILERPLATE}</p></article>" * 40}</section></main>
        <form><p>{BOILERPLATE}</p><textarea>{BOILERPLATE}</textarea><button>Send</button></form><footer>{BOILERPLATE}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{BOILERPLATE}</p></div><div class="top-menu"><ul>{LINKS}
        </ul></div><div class="wrap with-sidebar"><div class="post tag-ads">{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE}</div>
        </div><div class="sidebar">{f"<p>{BOILERPLATE}</p>" * 4}</div></div><div class="site_footer">{BOILERPLATE}</div>""",
    "title_in_header": f"""<nav>{LINKS}</nav><article><header><h1>Bridge to return</h1></header>
        <div><p>{FIRST_PARAGRAPH}<p>Yes.<div hidden>{BOILERPLATE}</div><p>{SECOND_PARAGRAPH}</div></article>""",
    "table": f"""<TABLE><TR><TD><UL>{LINKS}</UL><TD>{ARTICLE_HTML}<TR><TD>&copy; The Daily. <A HREF=/>Contact</A></TABLE>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div>""",
    "only_the_story": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_layout_pages(spark, range(LAYOUT_PAGES)))


def run_extraction(spark, model, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("text", lit("theirs"))
    return extract_main_text(pages_df, model)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<br> <br>e<p>f", ["ab c d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;x &am", ["<p> &amp; é x &am"]),
        (
            '<title>t</title><script>x="</p>"</script>a<!-- <p>b --><style>p{}</STYLE>c',
            ["ac"],
        ),
        (
            "<p title=\"a>b\" class='c'>1 < 2 <3</p></div>after<svg><text>no</text></svg><svg/>!",
            ["1 < 2 <3", "after!"],
        ),
        ("kept<script>never closed <p>no", ["kept"]),
        (f"&#{'9' * 5000};cut off<a hre", ["\ufffdcut off"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x!-", "<p>", "<td>", "</div>", "<a href>", "<h1>", "<nav>"]
        )
    ).map("".join)
)
def test_computes_features_for_arbitrary_markup(html):
    batch = PageBatch([html, None])
    assert (
        len(batch.features()) == len(batch.nodes)
        and len(batch.joined(batch.marked_content())) == 2
    )


def test_message_passing_computes_exact_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    tree_field = TreeField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 3))
    labellings = np.array(list(product((0, 1), repeat=8)))
    children = np.flatnonzero(parents >= 0)
    edge_scores = tree_field.edge_weights[
        labellings[:, parents[children]], labellings[:, children]
    ].sum(axis=1)
    weights = np.exp(labellings @ features @ tree_field.node_weights + edge_scores)
    assert tree_field.infer(Forest(parents), features)[0] == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    extracted_df = run_extraction(
        spark, model, [(1, name, html) for name, html in PAGES.items()]
    )
    assert dict(collect_sorted_rows(extracted_df, "url", "text")) == dict.fromkeys(
        PAGES, MAIN_TEXT
    )


def test_high_precision_and_recall_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_layout_pages(spark, range(5000, 5300)), model, ("main_text",)
    ).collect()
    expected, actual = (
        {
            (page_index, line)
            for page_index, row in enumerate(rows)
            for line in row[col_index].split("\n")
        }
        for col_index in (0, 1)
    )
    assert len(expected & actual) > 0.97 * max(len(expected), len(actual))


def test_handles_edge_case_pages(spark, model):
    long_html = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}"
    nested_html = f"{'<div>' * 3000}{ARTICLE_HTML}"
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "u", f"<nav>{LINKS}</nav>")] * 2,
        (3, "u", long_html),
        (4, "u", nested_html),
    ]
    expected_texts = ["", "", "", "", "\n".join([FIRST_PARAGRAPH] * 5000), MAIN_TEXT]
    expected = sort_rows(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert collect_sorted_rows(run_extraction(spark, model, rows)) == expected
    assert run_extraction(spark, model, []).isEmpty()
