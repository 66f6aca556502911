"""Test main text extraction across layouts. All pages, comments and broken markup are synthetic."""

import random
import re
from html import escape, unescape
from time import process_time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadmill.llm import queries
from leadmill.llm.html_extraction import (
    WORD_PRIORS,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    extract_page_text,
)
from tests.llm.corpus import prose
from tests.support.compare import rows_of

LABELLED_SCHEMA = "html string, text string"

# Each layout lists its elements in this order: header, menu, notice, article, ad, comments,
# sidebar, footer.
LAYOUTS = {
    "semantic": "header|nav|div role=dialog|article|aside|section id=comments|aside|footer",
    "classes": "div id=siteHeader|div class='top menu'|div class=cookie-bar|div class=post|"
    "div class=ad_slot|div class=comment-list|div id=sidebar|div class=footer",
    "bare": "div|div class=c1|div|div class=c2|aside|div class=c3|div|div",
}


def make_page(seed, layout):
    """Generate a random page and return its HTML and expected main text."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return prose(
            rng.random(),
            rng.randint(min_words, max_words),
            rng.choice(["north", "south"]),
        )

    def make_links():
        return (
            "<ul>"
            + "".join(f"<li><a href='/{n}'>{make_text(1, 5)}</a>" for n in range(6))
            + "</ul>"
        )

    def render_section(index, content):
        element = LAYOUTS[layout].split("|")[index]
        return f"<{element}>\n {content}</{element.split()[0]}>\n"

    blocks = [make_text(3, 9)]
    body = f"<h1>{blocks[0]}</h1>"
    for _ in range(rng.randint(2, 7)):
        heading = make_text(1, 4)
        start = make_text(15, 60) + " <&>"
        link = make_text(1, 3)
        end = make_text(1, 30)
        blocks += [heading, f"{start} {link} {end}"]
        body += f"<h2>{heading}</h2><p>{escape(start)}\n<a href=x>{link}</a> <em>{end}</em></p>"
        body += render_section(4, make_text(5, 30)) * (rng.random() < 0.3)
    template = "<div><b>{}</b><p>{}</p><a href='#'>reply</a></div>"
    comments = "".join(
        template.format(make_text(1, 2), make_text(5, 30))
        for _ in range(rng.randint(0, 5))
    )
    sections = {
        0: make_text(2, 4),
        1: make_links(),
        2: make_text(10, 20),
        3: body,
        5: comments,
        6: make_links(),
    }
    html = "".join(
        render_section(*item) for item in (sections | {7: make_text(5, 15)}).items()
    )
    return f"<html><head><title>{blocks[0]}</title></head><body>{html}", "\n\n".join(
        blocks
    )


@pytest.fixture(scope="module", params=["no_labels", "declared_articles"])
def weights(spark, request):
    pages = [
        make_page(seed, "semantic")
        for seed in range(60 * (request.param != "no_labels"))
    ]
    return fit_token_weights(
        label_by_markup(spark.createDataFrame(pages, LABELLED_SCHEMA))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (weight > 0) == (kind in WORD_PRIORS) for (kind, _), weight in weights.items()
    )


@pytest.mark.parametrize(
    "layout, share", [("semantic", 1), ("classes", 1), ("bare", 0.9)]
)
def test_held_out_pages_are_extracted_exactly(weights, layout, share):
    pages = [make_page(seed, layout) for seed in range(100, 200)]
    assert sum(
        extract_page_text(html, weights) == text for html, text in pages
    ) >= share * len(pages)


def test_training_labels_determine_extracted_content(spark):
    def make_labelled_page(seed, note_is_content):
        body, note = prose(seed, 80), prose(-seed, 20)
        html = f"<article><p>{body}</p></article><p>{note}</p>"
        return html, f"{body}\n\n{note}" if note_is_content else body

    for note_is_content in (True, False):
        rows = [
            *(make_labelled_page(seed, note_is_content) for seed in range(1, 40)),
            (None, ""),
            ("x", None),
        ]
        html, text = make_labelled_page(99, note_is_content)
        assert (
            extract_page_text(
                html, fit_token_weights(spark.createDataFrame(rows, LABELLED_SCHEMA))
            )
            == text
        )


@pytest.mark.parametrize(
    "html, text",
    [
        ("just words", "just words"),
        (
            "<p>a&nbsp;&amp;\t&#233;&#x1F600; &lt;p&gt; &am 1 < 2</p>",
            "a & é😀 <p> &am 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken<br>line here<br> <br>next block",
            "unbroken line here\n\nnext block",
        ),
        (
            '<p title="a > b">one<script>x("</p>")</script> two<!-- <p>no --></p>',
            "one two",
        ),
        (
            "<nav>home</nav><footer>all rights reserved</footer><p><a href=x>next</a></p>",
            "",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Yes.</p></article>",
            "Title\n\nYes.",
        ),
        (
            "<article><p>a post</p><article>a much longer answer</article></article>",
            "a post",
        ),
        (
            "<form><div class=page-and-sidebar><h1>All in</h1>one form</div>",
            "All in\n\none form",
        ),
        (
            "<p>seen by <span hidden>not </span>all<i style='display: none'>no</i>",
            "seen by all",
        ),
        ("<article class='tag-social has-comments'><p>kept</p></article>", "kept"),
        ("<main><p>text<form><p>sign up for all of our offers</form></main>", "text"),
        (
            "<div class=sidebar-left><article>no title here</article><p>x</div>y",
            "no title here",
        ),
        ("<pre>x = 1\n  <span class=hljs-comment># one</span></pre>", "x = 1 # one"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>open<script>never closed", "open"),
        (f"<p>a &#{'9' * 5000}; &#{'0' * 5000}66;", "a � B"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_markup(weights, html, text):
    assert extract_page_text(html, weights) == text


@pytest.mark.parametrize(
    "template",
    [
        "<table><tr><td><a href=a>Home</a><br><a href=b>News</a><td><b>{0}</b><br><br>{1}"
        "<br><br>{2}<td>{other}</table><div>{other}</div>",
        "<div><h1>{other}</h1></div><div><div><h2>{0}</h2><p>{1}<p>{2}</div></div><p>{other}",
        "<div><h1>{0}</h1><div>{1}</div><div>{2}</div></div><div><div>{other}</div></div>",
        "<div class=post><header><h1>{0}</h1></header><p>{1}<p>{2}</div><header>{other}</header>",
        "<div><h2 id=search>{0}</h2><p>{1}<p>{2}</div><article>{other}</article><article>x",
    ],
    ids=["table", "site_title", "divs", "own_header", "teasers"],
)
def test_generalizes_to_unseen_layouts(weights, template):
    blocks = [prose(1, 5), prose(2, 60), prose(3, 50)]
    boilerplate = prose(4, 3 if "<h1>{other}" in template else 15)
    assert extract_page_text(
        template.format(*blocks, other=boilerplate), weights
    ) == "\n\n".join(blocks)


EDGE_CASE_PAGES = {
    "labelled_advert": "<article><p>{0}<div aria-label=Advertisement>{other}</div><p>{1}</article>",
    "labelled_text": "<article><section aria-label='On social life'><p>{0}</section><p>{1}",
    "advert_slot": "<article><p>{0}<div data-ad-slot=3>{other}</div><p>{1}</article>",
    "microdata": "<article><p>{0}<p>{1}<div itemprop=comment>{other}</div></article>",
    "german": "<article><p>{0}<div class=werbung>{other}</div><p>{1}<div id=kommentare>{other}",
    "unseen": "<article><p>{0}<i class=sr-only>{other}</i><noembed>{other}</noembed><p>{1}",
    "page_builder": "<main><div class=elementor-widget>{0}</div><div class=elementor-widget>{1}",
    "split_body": "<p itemprop=articleBody>{0}<aside>{other}</aside><p itemprop=articleBody>{1}",
    "doubled_article": "<article><article><p>{0}<p>{1}</article><article>{other}</article>",
    "wrapper": "<div id=sidebar-layout><main><p>{0}<p>{1}</main></div><aside>{long}",
    "form": "<form><article><p>{0}<p>{1}</article></form><div id=comments><article>{long}",
    "teaser": "<div><h1>{0}</h1><p>{1}</div><div class=sidebar><article>{other}</article>",
    "open_menu": "<nav><a href=x>{other}</a><main><p>{0}<p>{1}</main>",
    "open_header": "<header>The site<article><p>{0}<p>{1}</article><footer>{long}</footer>",
    "open_link": "<a href=x>Home<div><p>{0}<p>{1}</div>",
    "open_item": "<ul><li class=ad><b>{other}<li><p>{0}<p>{1}</ul>",
    "open_term": "<dl><dt class=ad>{other}<dd>{0}<dd>{1}</dl>",
    "open_cell": "<table><tr><td class=ad><b>{other}<tr><td><p>{0}<p>{1}</table>",
}


@pytest.mark.parametrize("name", EDGE_CASE_PAGES)
def test_edge_case_markup_keeps_article_and_drops_boilerplate(weights, name):
    blocks = [prose(1, 60), prose(2, 20)]
    html = EDGE_CASE_PAGES[name].format(*blocks, other=prose(3, 30), long=prose(4, 600))
    assert extract_page_text(html, weights) == "\n\n".join(blocks)


@given(
    st.lists(
        st.sampled_from(
            """<article> </article> <main> <nav> </nav> <form> <div> </div> <h1> </h1> <p> </p> <li>
            <td> <tr> <dd> <b> </b> </a> <br> </html> </body> word word word""".split()
            + [
                "<a href=x>",
                "<div class=sidebar>",
                "<p hidden>",
                "<div itemprop=articleBody>",
            ]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_subsequence_of_input_words(weights, tokens):
    html = "".join(
        f" {i} " if token == "word" else token for i, token in enumerate(tokens)
    )
    positions = list(map(int, extract_page_text(html, weights).split()))
    assert positions == sorted(set(positions)) and all(
        tokens[i] == "word" for i in positions
    )


def test_pathological_pages_take_linear_time(weights):
    start = process_time()
    for fragment in (
        "<div>x",
        "<b></i>",
        "<a x='",
        "<!--",
        "<script ",
        "<",
        "<li><b>",
        "&#",
        "<a =",
    ):
        extract_page_text(fragment * 20_000, weights)
    extract_page_text("<form><main>x" * 10_000, weights)
    assert process_time() - start < 20


def test_extraction_preserves_rows_and_columns(spark, weights):
    long_text = "\n\n".join(prose(seed, 200) for seed in range(1000))
    long_page = "<p>" + long_text.replace("\n\n", "<p>")
    rows = [(None, ""), ("", ""), (" \n", ""), (long_page, long_text)]
    rows += [make_page(1, "classes")] * 2
    pages_df = spark.createDataFrame(rows, "html string, wanted string").withColumn(
        "text", F.lit(1)
    )
    extracted_df = extract_main_text(pages_df, weights)
    assert extracted_df.columns == pages_df.columns
    assert rows_of(extracted_df, "html", "text") == rows_of(pages_df, "html", "wanted")
    assert extract_main_text(pages_df.limit(0), weights).count() == 0


def test_extracts_full_articles_from_sample_pages(spark, sample_dumps):
    expected = []
    for page_id, url, html in queries.read_table(
        spark, sample_dumps, "pages"
    ).collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, sample_dumps)) == sorted(expected)
