"""Tests for main-text extraction from synthetic HTML pages, with and without semantic markup."""

import html
import re

import pytest

from tablewright.llm.html_blocks import split_blocks
from tablewright.llm.html_text import (
    BlockThresholds,
    Label,
    extract_main_blocks,
    main_text,
)
from tablewright.llm.queries import page_texts
from tests.llm.corpus import generate_prose
from tests.support import assert_rows, evaluate, read_parquet_rows

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 60)
OTHER = generate_prose(3, 60)
MENU = "<div><a href=/>Home</a> | <a href=/news>News</a> | <a href=/about>About us</a></div>"
KEYWORDS = (
    "cheap flights hotels insurance loans casino poker watches handbags sneakers crypto"
)


@pytest.mark.parametrize(
    ("page", "label"),
    [
        (f"<div>{FIRST}</div>", Label.GOOD),
        (f"<div>{FIRST} <a href=x>a source</a></div>", Label.GOOD),
        (f"<div><a href=x>{FIRST}</a></div>", Label.BAD),
        (f"<div>{KEYWORDS}</div>", Label.BAD),
        (f"<div>{FIRST[:100]}</div>", Label.UNDECIDED),
        ("<div>So it is.</div>", Label.UNDECIDED),
    ],
)
def test_classifies_blocks_by_length_links_and_stop_words(page, label):
    assert [BlockThresholds().judge(block) for block in split_blocks(page)] == [label]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    page = (
        f"<body><div><div>Daily Post</div>{MENU}<div>Sign in</div></div>"
        f"<div><h2>Headline</h2><p>{FIRST}<p>Yes.<p>{SECOND}<p>The end.</div>"
        f"<div><div>Tags</div><div>{KEYWORDS}</div>{MENU}<div>All rights reserved</div></div>"
    )
    assert extract_main_blocks(page) == ["Headline", FIRST, "Yes.", SECOND, "The end."]


def test_excludes_text_in_boilerplate_elements():
    page = (
        f"<title>{OTHER}</title><body class='has-sidebar'><header><p>{OTHER}</p></header>"
        f"<div id=cookieNotice>{OTHER}</div><p>{OTHER}<main class='with-comments'>"
        f"<article><header><h1>Headline</h1></header><p>{FIRST}<div class='ad-slot'>{OTHER}</div>"
        f"<p>Between.<aside>{OTHER}</aside><p hidden>{OTHER}<p>{KEYWORDS}<footer>{OTHER}</footer>"
        f"<section class=comments><article><p>{OTHER}</article></section></article></main>"
        f"<form><p>{OTHER}<textarea></form>{OTHER}</textarea></form>"
    )
    assert extract_main_blocks(page) == ["Headline", FIRST, "Between.", KEYWORDS]


def test_extracts_main_content_from_page_wrapped_in_form():
    assert extract_main_blocks(
        f"<form>{MENU}<main><p>{FIRST}</main><p>{OTHER}</form>"
    ) == [FIRST]


def test_keeps_article_with_only_short_blocks():
    assert extract_main_blocks(f"{MENU}<div><h1>Oh</h1><p>Well.</div>{MENU}") == [
        "Oh",
        "Well.",
    ]


def test_handles_entities_whitespace_and_malformed_markup():
    page = (
        "<ARTICLE><p title='a>b'>un<b>bro</b>ken\n &amp;lt; &eacute;&#x41;&#66;<br/>1 < 2"
        "<script>if (a<b) '</p>'</script><!-- <p>old --><style>p{}</style><svg/> on"
        f"<ul><li>one<li>two &#{'0' * 5_000}65;</ul></b></i>tail"
    )
    assert extract_main_blocks(page) == [
        "unbroken &lt; éAB 1 < 2 on",
        "one",
        "two A",
        "tail",
    ]


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<a ", "<!--", "</p>", "<p x='", "<script>"]
)
def test_parses_pathological_markup_in_linear_time(opening):
    assert extract_main_blocks(f"<p>{FIRST}</p>" + opening * 100_000) == [FIRST]


def test_handles_null_empty_duplicate_and_long_pages(spark):
    pages = [None, "", "<nav>Home</nav>", "plain", "plain", f"<p>{FIRST}" * 5_000]
    expected = ["", "", "", "plain", "plain", "\n".join([FIRST] * 5_000)]
    assert (
        evaluate(spark, "text string", zip(pages), main_text("text", separator="\n"))
        == expected
    )
    assert evaluate(spark, "text string", [], main_text("text")) == []


def test_page_texts_returns_article_content(spark, data_dir):
    expected = []
    for page in read_parquet_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, data_dir), expected)
