"""Test main text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsieve.llm.main_text import extract_main_text, main_text
from rowsieve.plans.shaping import create_small_df
from tests.llm.corpus import TextGenerator
from tests.llm.layouts import SiteGenerator
from tests.support.harness import assert_same_rows

A, B, C, NOISE = (
    TextGenerator(seed).prose(n).replace(". ", ", ")
    for seed, n in enumerate((60, 45, 50, 150))
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that is worth reading</a>'
    for n in range(12)
)
STORY = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> <h1> <html> </html> <svg> <![x <!-- &#x < > x".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><footer>{NOISE}</footer>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div><div>(c) Us</div>",
    "named": f'<div id="cookieNotice">{C}</div><div class="post">{STORY}</div><div class="side-bar"><p>{NOISE}</div>',
    "comments": f'<main><article>{STORY}<section id="comments"><article><p>{NOISE}<p>{NOISE}</article></section>',
    "unnamed comments": f"<div>{STORY}</div><div><h3>4 answers</h3>{f'<div><p>Ann, Monday<p>{NOISE}</div>' * 4}</div>",
    "unnamed notice": f'<div class="k2">{C[:120]}</div><div class="k7">{STORY}</div><div class="k9"><p>{C[:150]}</div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>(c) Us</table>",
    "wrapped": f'<body class="has-sidebar"><form><div class="left-sidebar"><div>{STORY}</div><aside>{C}</aside></form>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{A}</section><p>Short.<section><p>{B}</section>",
    "siblings": f'<div><h1>Title</h1><div><p>{A}<p>Short.</div><div class="ad">{C}</div><div><div><p>{B}',
    "line breaks": f"<div><h1>Title</h1>{A.replace(' ', '<br>', 1)}<br><br>Short.<br> <br/>{B}</div><ul>{LINKS}</ul>",
    "intruders": f"<article>{STORY}<script>a='<p>'</script><form><p>{C}</form><p hidden>x</p><ul>{LINKS}</ul>",
    "misnested": f"<b><article><h1>Title</h1><p>{A}<p>Sho</b>rt.</span><p>{B}</article>{C}",
    "deep": "<div><b>" * 5000 + STORY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_keeps_article(layout):
    assert main_text(f"<!DOCTYPE html><title>Tab</title>{LAYOUTS[layout]}").split(
        "\n"
    ) == ["Title", A, "Short.", B]


@pytest.mark.parametrize(
    "style, accuracy", [("semantic", 1), ("named", 1), ("unnamed", 0.9), ("table", 0.9)]
)
def test_exact_match_accuracy_on_generated_sites(style, accuracy):
    pages = [SiteGenerator(style, seed).page() for seed in range(300)]
    assert sum(
        main_text(html).split("\n") == blocks for html, blocks in pages
    ) >= accuracy * len(pages)


def test_interview_is_not_misclassified_as_comments():
    turns = "".join(f"<div><p>Ann:<p>{answer}</div>" for answer in (A, B, C))
    assert main_text(f"<div><h1>Title</h1><div>{turns}").split("\n") == [
        "Title",
        "Ann:",
        A,
        "Ann:",
        B,
        "Ann:",
        C,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c &#233;&eacute; <a href=x>d</a><!-- no --><ul><li>e<li>f</ul>g"
    assert main_text(page) == "a&lt; bc éé d\ne\nf\ng"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_whitespace(fragments):
    text = main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_extraction_preserves_other_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, f"<nav>{LINKS}</nav>", "old"),
        (4, "bare text", "old"),
    ]
    result_df = extract_main_text(
        create_small_df(spark, rows, "page_id int, html string, Text string")
    )
    assert_same_rows(result_df, [(1, ""), (2, ""), (3, ""), (4, "bare text")])
