"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revspine.llm import jobs
from revspine.llm.html_text import BlockRules, extract_main_text
from tests.llm.support import make_documents, stored
from tests.support import collect_sorted_rows

extract = BlockRules().extract

PROSE = (
    "The river was high for most of the spring, and it took a week to get the sheep to the far side. "
    * 2
    + "So."
)
DOUBTFUL = (
    "It was agreed that the bridge would be built in the autumn of the following year."
)
KEYWORDS = "cheap flights hotels rental cars holidays cruises insurance deals discounts vouchers offers"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a> (3)</ul>'


def to_html_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "expected"),
    [
        pytest.param(
            [LINKS, PROSE, KEYWORDS], [PROSE], id="densities decide long blocks"
        ),
        pytest.param(
            [PROSE, "Yes.", "No.", PROSE],
            [PROSE, "Yes.", "No.", PROSE],
            id="short between good",
        ),
        pytest.param(
            [LINKS, "Log in", KEYWORDS, PROSE], [PROSE], id="short between bad"
        ),
        pytest.param(
            ["Welcome", PROSE, "Print", LINKS], [PROSE], id="short between good and bad"
        ),
        pytest.param(
            [LINKS, "<h1>Floods</h1>", PROSE, "<h2>More</h2>", LINKS],
            ["Floods", PROSE],
            id="headings",
        ),
        pytest.param(
            [LINKS, "<h1>Floods</h1>", "At last.", PROSE],
            ["Floods", "At last.", PROSE],
            id="lead",
        ),
        pytest.param(
            [PROSE, "Then:", DOUBTFUL, LINKS, DOUBTFUL],
            [PROSE, "Then:", DOUBTFUL],
            id="doubtful",
        ),
        pytest.param(
            [f'<p><a href="/">{PROSE}</a></p>', "Only this."], [], id="nothing good"
        ),
    ],
)
def test_extracts_main_text_without_semantic_markup(blocks, expected):
    assert extract(to_html_paragraphs(*blocks)) == "\n".join(expected)


def test_removes_prose_like_boilerplate_and_keeps_non_prose_article_text():
    page = f"""<html><head><title>Tab</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{LINKS}</nav><div id="cookie-notice">{PROSE}</div>
        <p>{PROSE}</p><form><article><header><h1><a href="/self">Title</a></h1></header><p>{KEYWORDS}
        <p class="ad">{PROSE}<p>Kept<span class="share"> Share</span> whole.<!-- note --><p hidden>Secret</p>
        <form><label>Your mail</label><textarea>Text</textarea><button>Send</button></form>{LINKS}<p>Last.</p>
        <section id="comments"><article><p>{PROSE}</p></article></section></article></form>
        <aside>{PROSE}</aside><footer>{PROSE}</footer></body></html>"""
    assert extract(page) == f"Title\n{KEYWORDS}\nKept whole.\nLast."


def test_teaser_in_article_tag_does_not_override_untagged_main_text():
    assert extract(
        to_html_paragraphs(PROSE, PROSE) + "<article>Next</article>"
    ).startswith(f"{PROSE}\n{PROSE}")


def test_skips_blocks_in_hidden_elements_without_splitting_lines():
    page = "<main><p>One <noscript><div><p>no<br><br>script</div></noscript>line<p hidden>no<p>two"
    assert extract(page) == "One line\ntwo"


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<main><p><b>Fish &amp;\n\t chips&nbsp;&#8364;5 &amp;lt;<br>a<i>b</i>c<br> <br>next</i></div><td>cell<![x]>"
    assert extract(page) == "Fish & chips €5 &lt; abc\nnext\ncell"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a\thref> <li> </ul> <main> <nav> <br> <![ <!-- < & &# x ; ' 9".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract("<main>" + "".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        "<",
        "<main>" + "<div><b>" * 20_000 + "deep",
        to_html_paragraphs(*[PROSE] * 5_000),
    ]
    pages.append("<main>&#" + "9" * 5_000)
    expected_texts = ["", "", "", "deep", "\n".join([PROSE] * 5_000), "�"]
    df = make_documents(
        spark, [*enumerate(pages), *[(None, PROSE)] * 2], "page_id long, html string"
    )
    assert collect_sorted_rows(df.select("page_id", extract_main_text())) == [
        *enumerate(expected_texts),
        *[(None, PROSE)] * 2,
    ]


def test_job_extracts_exact_article_text(spark, large_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(stored(large_dir, "pages")):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.extract_pages(spark, large_dir)) == expected
