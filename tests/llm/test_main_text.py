"""Tests for main text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from awardlens.llm.html import boosting, dom, layouts
from awardlens.llm.html.features import TreeBatch
from awardlens.llm.html.main_text import (
    decode,
    default_model,
    extract,
    train,
    with_main_text,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame

ONE, TWO, OTHER = (f"{generate_text(seed, 40)}." for seed in range(3))
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)
ARTICLE = f"<h1>The title</h1><p>{ONE}</p><h2>Next</h2><p>{TWO}</p><p>End.</p>"
SITE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id=comments><h2>Replies</h2><article><p>{OTHER} {OTHER} {OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<div class="cookieNotice"><p>{OTHER}</p></div><div id="top-menu">{LINKS}</div>
        <div class="page with-sidebar"><div class="post">{ARTICLE}<div class="comment"><p>{OTHER}</p></div></div>
        <div class="sidebar"><p>{OTHER}</p></div></div><div class="footer">{OTHER}</div>""",
    "unmarked": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{LINKS}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{ARTICLE}<tr><td class=footer>Small print</table>",
    "interrupted": f"""<article><header><h1>The title</h1></header><p>{ONE}<div class="ad">{OTHER}</div><h2>Next</h2>
        <form><p>{OTHER}</p><button>Go</button></form><p>{TWO}<p hidden>{OTHER}<p>End.
        <footer>{LINKS}</footer></article>""",
    "bare": ARTICLE,
}


def blocks(html: str) -> list[str]:
    return dom.get_block_texts(dom.parse(html))


def test_parses_html_like_a_browser():
    html = """<!DOCTYPE html><title>T</title><SCRIPT>a="</p><p>x"</script ><!-- <p>no --><p title="a>b">1 &lt; 2<b>!
        &amp;amp;&nbsp;&#233;<br>x <svg><text>icon</text></svg><P>a < b<i>old</i></p>tail<hr>end<style>cut off"""
    assert blocks(html) == ["1 < 2! &amp; é x", "a < bold", "tail", "end"]
    assert blocks(f"&#{'9' * 5000}; &#") == ["\ufffd &#"]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<li",
                "</div>",
                "<td>",
                "<a href=",
                "<!--",
                "<svg>",
                ">",
                '"',
                "x",
                "&",
            ]
        )
        | st.sampled_from(["<b hidden>", "<b>", "</b>", "</svg>", " "])
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    assert all(
        node.parent < max(index, 1)
        for index, node in enumerate(dom.parse("".join(fragments)))
    )


@pytest.mark.parametrize("site", SITE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(site):
    assert extract([SITE_LAYOUTS[site]], default_model()) == [
        f"The title\n{ONE}\nNext\n{TWO}\nEnd."
    ]


# Maps markup inside an article to the lines it should add to the extracted text.
ARTICLE_BODY_CASES = {
    '<p>Before <span class="ad">Buy <span>it</span> now</span> and after.</p>': [
        "Before and after."
    ],
    "<p>Seen<span hidden> or not</span>, and on.</p>": ["Seen, and on."],
    f'<ins class="adsbygoogle"><div>{OTHER}</div></ins>': [],
    "<amp-ad>Buy it now</amp-ad>": [],
    f"<cookie-banner><p>{OTHER}</p></cookie-banner>": [],
    f'<app-comments class="comments"><p>{OTHER}</p><p>{OTHER}</p></app-comments>': [],
    f'<div class="werbung">{OTHER}</div>': [],
    f'<section id="comentarios"><p>{OTHER}</p></section>': [],
    f'<section id="social-impact"><h2>Impact</h2><p>{OTHER}</p></section>': [
        "Impact",
        OTHER,
    ],
    f'<section id="related-work"><p>{OTHER}</p></section>': [OTHER],
    f'<div id="related-reading">{LINKS}</div>': [],
    '<h2 id="legal-background">The law</h2>': ["The law"],
    '<p><a href="/report">Read the whole report here.</a></p>': [
        "Read the whole report here."
    ],
    "<p>An icon <svg><text>x</text></svg> within.</p>": ["An icon within."],
    '<p>By <span class="author">Ann</span> <time-ago>today</time-ago>.<img hidden> Yes.</p>': [
        "By Ann today. Yes."
    ],
    "<p>Left open <span class=ad>Buy": ["Left open"],
}


@pytest.mark.parametrize("markup", ARTICLE_BODY_CASES, ids=lambda markup: markup[:30])
def test_removes_embedded_boilerplate_without_false_positives(markup):
    page = f"<nav>{LINKS}</nav><article><h1><a href=/this>The title</a></h1><p>{ONE}</p>{markup}<p>{TWO}</p></article>"
    assert extract([page], default_model()) == [
        "\n".join(["The title", ONE, *ARTICLE_BODY_CASES[markup], TWO])
    ]


def block_f1(model, pages: list[tuple[str, str]]) -> float:
    predicted = [
        set(text.split("\n")) for text in extract([html for html, _ in pages], model)
    ]
    expected = [set(text.split("\n")) for _, text in pages]
    return (
        2
        * sum(len(a & b) for a, b in zip(predicted, expected))
        / sum(map(len, predicted + expected))
    )


def test_default_model_f1_on_held_out_pages():
    assert (
        block_f1(default_model(), list(layouts.generate_labelled_pages(300, seed=1)))
        > 0.98
    )


def test_trains_model_on_labelled_pages(spark):
    labelled_df = frame(
        spark,
        "html string, text string",
        [*layouts.generate_labelled_pages(150, seed=2), (None, None)],
    )
    assert (
        block_f1(
            train(labelled_df, max_nodes=10_000),
            list(layouts.generate_labelled_pages(100, seed=3)),
        )
        > 0.93
    )
    with pytest.raises(ValueError, match="no labelled pages"):
        train(labelled_df.limit(0))


def test_boosting_learns_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (5, 4000)).astype(np.float32)
    labels = features[0] * features[1] > 0
    model = boosting.fit(features[:, :3000], labels[:3000], trees=40)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


def test_decode_finds_optimal_labelling_under_parent_constraint():
    trees = TreeBatch([dom.parse("<div><p>a</p><ul><li>b<li>c</ul></div>d")])
    labellings = np.array(list(product([False, True], repeat=len(trees.nodes))))
    valid_labellings = labellings[
        (labellings <= labellings[:, trees.parents]).all(axis=1)
    ]
    for log_odds in np.random.default_rng(0).normal(size=(100, len(trees.nodes))):
        assert np.array_equal(
            decode(trees, log_odds),
            valid_labellings[(valid_labellings @ log_odds).argmax()],
        )


def test_with_main_text_handles_edge_case_pages(spark):
    paragraphs = [generate_text(i, 30) for i in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><script>x</script>", ""),
        *[(f"<article><p>{ONE}", ONE)] * 2,
        ("<div>" * 3000 + f"<article><p>{ONE}", ONE),
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            "\n".join(paragraphs),
        ),
    ]
    pages_df = frame(
        spark,
        "page_id long, html string, wanted string",
        [(None, *case) for case in cases],
    )
    result_rows = with_main_text(with_conflicting_columns(pages_df)).collect()
    assert_conflicting_columns_preserved(result_rows)
    assert [row.text == row.wanted for row in result_rows] == [True] * len(cases)
    assert with_main_text(pages_df.limit(0)).collect() == []
