"""Test main text extraction on synthetic pages outside the decision tree's training set."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmart.llm.html.blocks import blocks_of
from cellmart.llm.html.extraction import extract_text, load_labelled_pages, train_tree
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import generate_text
from tests.support import rows_of

SCHEMA = "page_id long, url string, html string"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
A, B, C = (generate_text(n, 60) + "." for n in range(3))

CASES = {
    "semantic": (
        f"<title>T</title><header><h1>Site</h1>{MENU}</header><div class='cookieNotice'>{C}</div>"
        f"<main><article><header><h1>Headline</h1><p>By A. Writer</header><p>{A}<p>Yes."
        f"<div class='ad-slot'>{C}</div><p>{B}<form><label>Your email</label></form></article>"
        f"<section id=comments><article><p>{C}</article></section></main><aside>{C}</aside>"
        f"<footer>{C}</footer>",
        f"Headline\n{A}\nYes.\n{B}",
    ),
    "classes": (
        f"<div class='page has-sidebar'><div id=menu>{MENU}</div><div class=post><h2>Title</h2>"
        f"<p>{A}</p><p>Short one.</p></div><div class=sidebar>{C}</div></div>",
        f"Title\n{A}\nShort one.",
    ),
    "bare": (
        f"<div>{MENU}</div><div><p>{A}</p><p>{B}</p></div><div><a>Terms</a> | <a>Privacy</a></div>"
        "<div>Copyright 2024 Example</div>",
        f"{A}\n{B}",
    ),
    "references": (
        "<article><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p> a&amp;b &lt;p&gt;"
        "\n\t&#x1F642;  <b>bo</b>ld<p hidden>no<p><b>open<br><p>1 < 2",
        "a&b <p> 🙂 bold\nopen\n1 < 2",
    ),
    "framed by a form": (
        f"<form id=page><header>{MENU}</header><article><h1>Title</h1><p>{A}"
        f"<form><label>{C}</label></form></article><footer>{C}</footer></form>",
        f"Title\n{A}",
    ),
    "only a form": (f"<form><p>{A}<p>{B}<label>Your name</label></form>", ""),
    "no article": (f"<nav>{MENU}</nav><article></article><footer>{C}</footer>", ""),
    "deep and long": ("<article>" + f"<div>{A}" * 5000, "\n".join([A] * 5000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(load_labelled_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    rows = [(None, name, html) for name, (html, _) in CASES.items()] * 2
    df = create_small_dataframe(spark, SCHEMA, rows).withColumns(
        {"text": F.lit(1), "blocks": F.lit(2)}
    )
    return rows_of(extract_text(df, tree), "url", "text")


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert [text for url, text in extracted if url == name] == [CASES[name][1]] * 2


def test_keeps_article_paragraphs_of_any_length(spark, tree):
    rng = random.Random(0)

    def generate_line() -> str:
        return generate_text(
            rng.random(), rng.choice([1, 2, 4, 9, 15, 40, 300])
        ) + rng.choice(["", "."])

    articles = [[generate_line() for _ in range(rng.randint(1, 6))] for _ in range(300)]
    pages = [
        f"{MENU}<div>{generate_line()}</div><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>{generate_line()}"
        for title, *paragraphs in articles
    ]
    df = create_small_dataframe(
        spark, SCHEMA, [(n, None, html) for n, html in enumerate(pages)]
    )
    assert [row[2].split("\n") for row in rows_of(extract_text(df, tree))] == articles


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> </ul> <a> </a> <![x <!-- <? & &#0; < > w".split()
        )
    )
)
def test_block_word_counts_are_consistent_for_arbitrary_markup(fragments):
    for block in blocks_of(" ".join(fragments)):
        assert 0 <= block.linked_words <= block.words == len(block.text.split(" "))
