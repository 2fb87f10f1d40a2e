"""Test tree inference against exhaustive enumeration, and text extraction on synthetic pages."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from forecourt.llm.dom import parse
from forecourt.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from forecourt.llm.page_layouts import PAGE_TEMPLATES, render_page
from forecourt.llm.tables import read_corpus
from forecourt.llm.tree_model import Forest
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import read_records

LINES = ["A title", prose(1, 40) + ".", "Short", "A link", prose(2, 60) + "."]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}<p><a href=x>{}</a><p>{}</p>".format(*LINES)
BOILERPLATE_HTML = f"<p>{prose(3, 70)}.</p>"
MENU_HTML = "<ul>" + "<li><a href=/>Section</a>" * 6 + "</ul>"
FURNITURE = (
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class='cookie-notice'>{BOILERPLATE_HTML}</div>"
    f"<aside><article>{BOILERPLATE_HTML}</article></aside><form>{BOILERPLATE_HTML}<button>Send</button></form>"
    f"<section id=readerComments><article class=content>{BOILERPLATE_HTML * 9}</article></section>"
    f"<span class=ad>Buy now.</span><div hidden>{BOILERPLATE_HTML}</div><footer>{BOILERPLATE_HTML}</footer>"
)


@pytest.fixture(scope="module")
def model(spark, data_root):
    pages_df = read_corpus(spark, str(data_root / "sf0.01"), "pages")
    return fit_content_model(label_by_markup(pages_df), frames=PAGE_TEMPLATES)


def extract_page_texts(spark, model, pages):
    records = [(n, None, html) for n, html in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, records, "pages"), model).orderBy(
        "page_id"
    )
    return [row.text for row in extracted_df.collect()]


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5, 3])
    depths = np.array([0, 1, 2, 2, 1, 0, 1, 3])
    scores = rng.normal(size=8)
    potentials = rng.normal(size=(8, 2, 2))
    states = np.array(list(product((0, 1), repeat=8)))
    edge_scores = potentials[range(8), states[:, parents], states]
    weights = np.exp(states @ scores + edge_scores @ (depths > 0))
    node_marginals, edge_marginals = Forest(parents, depths).marginals(
        scores, potentials
    )
    assert node_marginals == pytest.approx(weights @ states / weights.sum())
    assert edge_marginals[:, 0, 1] == pytest.approx(
        weights @ (states > states[:, parents]) / weights.sum()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d &amp; &#233;&lt;<br>e<p>f", ["a bc d & é<", "e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        ("<p>a<span style='display: none'>x<span>y</span>z</span>b</div></p>", ["ab"]),
        (
            "<b><p>a</b>b<table><tr><td>c<td>d<tr><td>e</table>f",
            ["ab", "c", "d", "e", "f"],
        ),
        ("<![odd]>a < b &#" + "9" * 5_000 + ";<svg/><a href='", ["a < b �"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_extracts_article_from_unseen_layouts(spark, model):
    pages = [
        f"{FURNITURE}<article>{ARTICLE_HTML}</article><div>{BOILERPLATE_HTML}</div>",
        f"<main><article>{ARTICLE_HTML}{FURNITURE}</article></main>",
        f"<body class=has-sidebar>{FURNITURE}<div class='post-content'>{ARTICLE_HTML}</div><div>Bye</div>",
        f"<main><div>Back soon!</div><article class='has-comments'>{ARTICLE_HTML}</article></main>",
        f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}</article></form>",
        f"{FURNITURE}<div>{ARTICLE_HTML}</div>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/>Imprint</a></div>",
    ]
    assert extract_page_texts(spark, model, pages) == ["\n".join(LINES)] * len(pages)


TEASER_HTML = (
    f"<article><h2><a href=/>Read next</a></h2><p>{prose(4, 25)}.</p></article>"
)
MISLEADING_PAGES = [
    f'<p>Skip to content</p><div class="content-sidebar-wrap"><main><article>{ARTICLE_HTML}',
    f"<form><article>{ARTICLE_HTML}</article></form><p>Powered by X</p>",
    f'<p>Hi</p><article class="post comments-open">{ARTICLE_HTML}</article>',
    f'<div class="right-sidebar"><div id=content>{ARTICLE_HTML}</div><div id=sidebar>{BOILERPLATE_HTML}</div></div>',
    f'<main>{ARTICLE_HTML}<div id="disqus_thread">{BOILERPLATE_HTML * 3}</div></main>',
    f"<main>{TEASER_HTML}<article>{ARTICLE_HTML}</article>{TEASER_HTML * 9}</main>",
    f"<div>{ARTICLE_HTML}</div>{TEASER_HTML}",
    f"<site-header>{BOILERPLATE_HTML}</site-header><app-root><article>{ARTICLE_HTML}<amp-ad>Buy.</amp-ad></article>",
]
ARTICLE_PARTS = {
    '<section id="side-effects"><h2>Effects</h2><p>Few.</section>': ["Effects", "Few."],
    '<h2 id="related-work">Related work</h2>': ["Related work"],
    '<h2 id="search">Search</h2>': ["Search"],
    '<p>Before <span class="ad">Buy <b>now</b>!</span>and after.</p>': [
        "Before and after."
    ],
    "<p>Cut <span class=ad>Buy<p>Next <button>Like</button>one.": ["Cut", "Next one."],
    "<p>On <relative-time>Monday</relative-time>, <math><mi>x</mi></math>.": [
        "On Monday, x."
    ],
    '<pre>x = 1 <span class="comment"># one</span></pre>': ["x = 1 # one"],
}


def test_keeps_article_and_excludes_teasers_despite_misleading_markup(spark, model):
    actual = extract_page_texts(spark, model, MISLEADING_PAGES)
    assert actual == ["\n".join(LINES)] * len(MISLEADING_PAGES)


def test_handles_anchors_inline_ads_and_unknown_tags_in_article(spark, model):
    actual = extract_page_texts(
        spark,
        model,
        [f"<article>{ARTICLE_HTML}{fragment}</article>" for fragment in ARTICLE_PARTS],
    )
    assert actual == ["\n".join(LINES + lines) for lines in ARTICLE_PARTS.values()]


def test_keeps_article_when_heading_is_in_separate_container(spark, model):
    title, body = ARTICLE_HTML.split("</h1>")
    pages = [
        f"<div>{MENU_HTML}</div><div>{title}</h1><p>By a writer</p></div><div>{body}</div>",
        f"<article>{title}</h1></article><article>{body}</article>",
    ]
    assert all(
        set(LINES) <= set(text.split("\n"))
        for text in extract_page_texts(spark, model, pages)
    )


def test_extraction_is_unchanged_without_semantic_markup(spark, data_root, model):
    pages = [record["html"] for record in read_records(data_root / "sf0.1", "pages")]
    container_tag_pattern = (
        r"<(/?)(?:article|aside|div|footer|form|header|nav|section)\b[^>]*>"
    )
    stripped = [re.sub(container_tag_pattern, r"<\1div>", page) for page in pages]
    assert extract_page_texts(spark, model, stripped) == extract_page_texts(
        spark, model, pages
    )


def test_block_precision_and_recall_on_held_out_layouts(spark, data_root):
    labeled_df = label_by_markup(
        read_corpus(spark, str(data_root / "sf0.01"), "pages")
    ).dropna()
    is_held_out = "xxhash64(html) % 3 = 0"
    model = fit_content_model(
        labeled_df.where(f"NOT ({is_held_out})"), frames=PAGE_TEMPLATES[::2]
    )
    articles = [
        row.main_text.split("\n")
        for row in sorted(labeled_df.where(is_held_out).collect())
    ]
    filler = [line for lines in articles for line in lines]
    rng = Random(1)
    pages = [
        render_page(lines, filler, rng.choice(PAGE_TEMPLATES[1::2]), rng)
        for lines in articles
    ]
    extracted = [
        set(text.split("\n")) for text in extract_page_texts(spark, model, pages)
    ]
    true_positives = sum(
        len(blocks & set(lines)) for blocks, lines in zip(extracted, articles)
    )
    assert true_positives > 0.95 * sum(map(len, extracted))
    assert true_positives > 0.95 * sum(len(set(lines)) for lines in articles)


def test_training_on_labeled_pages_overrides_prior(spark):
    def make_labeled_page(n):
        steps = [f"step {n} {step}" for step in range(4)]
        return (
            f"<div><p>{prose(n, 40)}.</div><ol><li>{'<li>'.join(steps)}</ol>",
            "\n".join(steps),
        )

    labeled_df = table(
        spark, map(make_labeled_page, range(100)), "html string, main_text string"
    )
    html, main_text = make_labeled_page(999)
    assert extract_page_texts(spark, ContentModel(), [html]) != [main_text]
    assert extract_page_texts(spark, fit_content_model(labeled_df), [html]) == [
        main_text
    ]


def test_handles_edge_case_rows(spark, model):
    long_lines = [prose(n, 30) for n in range(10_000)]
    cases = [
        (None, "<article>x</article>", "x"),
        (None, "<article>x</article>", "x"),
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav><footer>{BOILERPLATE_HTML}</footer>", ""),
        (4, "<article><p>" + "<p>".join(long_lines), "\n".join(long_lines)),
        (5, "<article>" + "<div>" * 5_000 + "deep", "deep"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(n, None, html) for n, html, _ in cases], "pages")
    )
    actual = extract_main_text(pages_df, model).orderBy("page_id").collect()
    assert [(row.page_id, row.html, row.text) for row in actual] == cases
    assert preserves_conflicting_columns(actual)
