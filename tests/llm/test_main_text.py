"""Test pages are synthetic and handwritten independently of the training layouts."""

import html
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import queries
from ordermart.llm.lstm import BiLstm, SparseSequences
from ordermart.llm.main_text import BlockLabeller, extract_main_text, train_labeller
from ordermart.llm.page_blocks import PageParser
from ordermart.llm.page_layouts import SiteLayout, generate_labelled_pages
from tests.llm.corpus import (
    row_multiset,
    documents,
    make_text,
    sample_rows,
    add_conflicting_columns,
)

LABELLER = BlockLabeller.load()

HEADLINE = "Harbour bridge reopens after repairs"
FIRST_PARAGRAPH = "The bridge opened again on Monday, six weeks after cracks were found in two of its piers."
SECOND_PARAGRAPH = "Engineers say that the work will last for decades, although lorries must still go round."
THIRD_PARAGRAPH = (
    "Shops on both banks had lost a third of their trade and hope for a busy summer."
)
ARTICLE = " ".join([HEADLINE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
READER_COMMENT = (
    "I crossed it every day for years and never noticed anything wrong with it at all."
)
LINKS = '<a href="/">Home</a> <a href="/sport">Sport</a> <a href="/weather">Weather</a>'
BODY = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"

HTML_FRAGMENTS = [*"<>/&;![-\"' a\0", "p", "li", "svg", "</p>", "<td>", "<div hidden>"]

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Gull</h1><nav>{LINKS}</nav></header>
        <div class="cookie-bar">We store cookies on your device. <button>Agree</button></div>
        <main><article>{BODY}</article><section id="comments"><h2>Two comments</h2>
        <article class="comment"><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>&copy; The Gull</p></footer>""",
    "named divs": f"""<div id="top"><div class="menu">{LINKS}</div></div><div id="wrap">
        <div class="sidebar"><p>{READER_COMMENT}</p></div><div class="post">{BODY}</div>
        <div class="comments"><div class="comment"><b>ann</b><p>{READER_COMMENT} {READER_COMMENT}</p></div></div>
        </div><div id="footer">Printed by the sea since 1901.</div>""",
    "meaningless names": f"""<div class="x1">{LINKS}</div><div class="qz"><div class="k9">{BODY}
        </div><div class="zz"><h3>More</h3><ul><li><a href="/a">Ferry fares to rise</a>
        <li><a href="/b">New lifeboat named</a></ul></div></div>
        <div class="f0">&copy; 2024</div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td><a href="/a">Archive</a><br>
        <a href="/b">Letters</a><td>{BODY}<tr><td colspan=2>Copyright 1999 The Gull</table>""",
    "interrupted": f"""<nav>{LINKS}</nav><article><header><h1>{HEADLINE}</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad">Try our new winter tyres at half the price today.</div><p>{SECOND_PARAGRAPH}</p>
        <aside class="related"><a href="/a">Ferry fares to rise</a></aside><p>{THIRD_PARAGRAPH}</p>
        <form><label>Your address</label><input><button>Join</button></form>
        <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "bare": BODY,
}


def blocks(markup):
    return [block.text for block in PageParser(markup).blocks]


def accuracy(labeller, seeds):
    paragraphs = [make_text(3 + seed % 70, seed, 99) + "." for seed in seeds]
    pages = [PageParser(SiteLayout(paragraphs, Random(seed)).page()) for seed in seeds]
    labels = [block.leaf.label for page in pages for block in page.blocks]
    return np.mean(
        (labeller.network.probabilities(labeller.encode(pages)) > 0.5) == labels
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b> \n c&nbsp;d<br>e<p>f", ["ab c d e", "f"]),
        ("x &amp;amp; &#x41;&#66; &lt;i&gt; &bogus; &", ["x &amp; AB <i> &bogus; &"]),
        (
            '<title>t</title><style>p{}</style><script>a="</p>"</script><!-- c -->seen',
            ["seen"],
        ),
        (
            '<p hidden>a</p><p>b<span style="display: none">c</span>d<svg><g/></svg>e',
            ["bde"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></b>e", ["a", "b", "c", "d", "e"]),
        ("<![odd[ x ]]>1 < 2", ["1 < 2"]),
    ],
)
def test_parser_extracts_visible_text_blocks(markup, expected):
    assert blocks(markup) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_handles_arbitrary_markup(fragments):
    assert len(LABELLER.main_texts(["".join(fragments)])) == 1


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    page = f"<html><head><title>{HEADLINE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert LABELLER.main_texts([page]) == [ARTICLE]


def test_accuracy_on_unseen_layouts_and_words():
    assert accuracy(LABELLER, range(200)) > 0.98


def test_sample_page_text_matches_article_element(spark, medium_data):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = {
        page_id: extract_article(markup)
        for page_id, _, markup in sample_rows(medium_data, "pages")
    }
    actual = row_multiset(
        queries.page_main_text(spark, medium_data), "page_id", "text", "n_chars"
    )
    assert set(actual) == {
        (page_id, text, len(text)) for page_id, text in texts.items()
    }


def test_edge_case_pages(spark):
    long_page = (
        "<nav><a href=/>Home</a></nav><article>"
        + f"<p>{FIRST_PARAGRAPH}</p>" * 12_000
        + "</article>"
    )
    nested_page = "<article>" + "<div>" * 5000 + BODY
    rows = [
        (1, None),
        (None, ""),
        (2, "<p> </p>"),
        (3, BODY),
        (3, BODY),
        (4, long_page),
        (5, nested_page),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    pages = pages.withColumn("text", pages["page_id"])
    expected = {(1, ""): 1, (None, ""): 1, (2, ""): 1, (3, ARTICLE): 2, (5, ARTICLE): 1}
    expected[4, " ".join([FIRST_PARAGRAPH] * 12_000)] = 1
    assert row_multiset(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def test_trained_labeller_generalises_after_save_and_load(spark, tmp_path):
    docs = documents(spark, [(n, make_text(90, n, 5 + n % 40)) for n in range(400)])
    train_labeller(
        generate_labelled_pages(docs), max_pages=320, width=16, epochs=8
    ).save(tmp_path / "l.npz")
    assert accuracy(BlockLabeller.load(tmp_path / "l.npz"), range(1000, 1060)) > 0.9


@pytest.fixture
def tiny_network():
    rng = np.random.default_rng(0)
    initial_params = vars(BiLstm.untrained(5, 3, rng)).values()
    network = BiLstm(*(rng.normal(0.2, 0.5, param.shape) for param in initial_params))
    bounds = np.arange(0, 15, 2), np.array([0, 2, 2, 7])
    return network, SparseSequences(rng.integers(5, size=14), rng.random(14), *bounds)


def test_gradients_match_finite_differences(tiny_network):
    network, inputs = tiny_network
    labels = np.array([1, 0, 0, 1, 1, 0, 1])

    def compute_loss():
        probabilities = network.probabilities(inputs)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(inputs, labels)
    for name, param in vars(network).items():
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                getattr(gradients, name)[index], abs=1e-5
            )
            param[index] -= 1e-6


def test_context_propagates_only_within_a_sequence(tiny_network):
    network, inputs = tiny_network
    before = network.probabilities(inputs)
    inputs.values[8:10] += 1
    assert (network.probabilities(inputs) != before).tolist() == [False] * 2 + [
        True
    ] * 5
