"""All HTML pages in this module are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm.html_blocks import parse_blocks
from tenderflow.llm.html_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    classify,
    extract_main_text,
    extract_page_text,
)
from tenderflow.llm.tables import PAGES
from tests.llm.corpus import get_executed_plan
from tests.support import make_df

SENTENCE = (
    "The ferry to the island leaves at noon and is back in the harbour by the evening."
)
ONE, TWO, OTHER = (
    f"{prefix} {SENTENCE} {SENTENCE} {SENTENCE}"
    for prefix in ("One.", "Two.", "Other.")
)
KEYWORD_SPAM = "ferry island harbour tickets " * 9
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>'

PAGES_AND_BLOCKS = {
    "landmarks": (
        f"""<title>Tab</title><style>p{{}}</style><script>var t="</p>";</script>
        <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div class="cookieNotice">{OTHER}</div>
        <main><article><header><h1>Title</h1><p>Posted today</p></header><p><b>{ONE}<br><p>Yes.</p>
        <div class="ad">{OTHER}</div><!-- {OTHER} --><p hidden>no</p><p>{KEYWORD_SPAM}<p>End.
        <form><label>Mail</label><button>Go</button></form>
        <section id="comments"><article><p>{OTHER}</p></article></section></article>
        <div>{OTHER}</div></main><aside>{OTHER}</aside><footer>{OTHER}</footer>""",
        ["Title", ONE, "Yes.", KEYWORD_SPAM.strip(), "End."],
    ),
    "no hints at all": (
        f"""<div>Log in</div><div>{NAV_LINKS_HTML}</div><div><h2>Title</h2><p>{ONE}</p><p>Yes.</p>
        <p>{TWO}</p><ul><li>Last point</ul></div><div>Imprint</div><div>{KEYWORD_SPAM}</div>
        <div>Top</div>{NAV_LINKS_HTML}<p>&copy; 2024</p>""",
        ["Title", ONE, "Yes.", TWO, "Last point"],
    ),
    "frames around the article": (
        f"""<body class="sidebar"><form><div class="layout has-sidebar"><h1>Title</h1>
        <div>{ONE}<br> <br>{TWO}</div><div class="sidebar">{OTHER}</div></div></form>""",
        ["Title", ONE, TWO],
    ),
    "links in an article": (
        f'<article><p>See <a href="/">this</a> one.<p>{ONE}<h2>More</h2>{NAV_LINKS_HTML}</article>',
        ["See this one.", ONE],
    ),
    "references and spaces": (
        "<p> a&amp;b &lt;i&gt;\n\t&#x1F600;&eacute; un<i>broken</i><br>line <![odd]>",
        ["a&b <i> 😀é unbroken line"],
    ),
    "comments known only by their heading": (
        f"""<div><h1>Title</h1><p>{ONE}<h2>Comments on the plan</h2><p>{TWO}</div>
        <section><h2>2 Comments</h2><h3>Reader</h3><p>{OTHER}<p>{OTHER}</section>""",
        ["Title", ONE, "Comments on the plan", TWO],
    ),
    "articles within and beside the article": (
        f"""<article><div class="entry-header"><h1>Title</h1><p>Today</div><p>{ONE}
        <article><p>{OTHER}</article></article><article><h3>Next</h3><p>{OTHER}</article>""",
        ["Title", ONE],
    ),
    "an inner article as the body": (
        f"<article><h1>Title</h1><article><p>{ONE}</article></article>",
        ["Title", ONE],
    ),
    "a menu left open": (
        f"<nav>{NAV_LINKS_HTML}<div><h1>Title</h1><p>{ONE}</div>",
        ["Title", ONE],
    ),
    "adverts within a line": (
        f'<article><p>{ONE}<span class="ad">Buy</span></p><ins class="ads">Buy</ins></article>',
        [ONE],
    ),
    "only furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>", []),
}


@pytest.mark.parametrize("name", PAGES_AND_BLOCKS)
def test_extracts_only_main_content(name):
    html, expected_blocks = PAGES_AND_BLOCKS[name]
    assert extract_page_text(html) == "\n".join(expected_blocks)


def test_first_pass_classifies_blocks_independently():
    html = f'<p>{ONE}<p>{SENTENCE}<p>Yes.<p>{KEYWORD_SPAM}<p><a href="/">{ONE}</a>'
    assert list(map(classify, parse_blocks(html))) == [GOOD, LIKELY, SHORT, BAD, BAD]


@given(
    st.lists(
        st.sampled_from(
            [*"<>&\"' x", *"<p> </p> <![ <!-- </body> <h1> <header>".split()]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("<article>" + "".join(fragments)), str)


def test_edge_case_pages_produce_one_row_each(spark):
    deeply_nested_html = "<article>" + f"<div>{SENTENCE}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>😀")] * 2,
        (3, "u", deeply_nested_html),
    ]
    pages = make_df(spark, rows, PAGES.schema).selectExpr(
        "*", "0 AS text", "'' AS n_chars", "7 AS more"
    )
    extracted = extract_main_text(pages)
    expected_texts = ["", "", "😀", "😀", "\n".join([SENTENCE] * 20_000)]
    assert extracted.collect() == [
        (*row[:2], text, len(text), 7) for row, text in zip(rows, expected_texts)
    ]
    assert "Exchange" not in get_executed_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []
