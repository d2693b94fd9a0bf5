"""Tests for main-text extraction. All sites and pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm import queries
from castgraph.llm.article import article_text
from castgraph.llm.html_tree import Page
from castgraph.llm.main_text import extract_main_text
from castgraph.llm.tables import read_table
from tests.llm.samples import row_counts, get_corpus_dir, generate_text, table

_PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
_ARTICLE_HTML = (
    "<h1>Title</h1><p>The story itself, which is the longest thing on this page.</p>"
)
_ARTICLE_TEXT = "Title\nThe story itself, which is the longest thing on this page."
_HTML_FRAGMENTS = [" ", *"< > </ / p div li h1 a svg article = ' \" & ; !-- x".split()]
_NAV_LINKS_HTML = "".join(
    f"<li><a href=/{name}>{name}</a>" for name in ("Home", "News", "About")
)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<P>a &amp;&#32;b&nbsp;\n <b>c</b>d &lt;p&gt; &amp;lt;", "a & b cd <p> &lt;"),
        ('<p>e<br>f<div style="display: none">no', "e\nf"),
        (
            "<title>t</title><script>x = '</p><p>no'</script><!-- <p>no --><style>p{}</style>y",
            "y",
        ),
        (
            '<p title="a > b">1 < 2</p></div></span><p>open <b>bold<p>next',
            "1 < 2\nopen bold\nnext",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<p>a<span hidden>no</span><svg><text>no</text></svg> b", "a b"),
        ("<ul><li hidden>no<li>a</ul><p hidden>no<p>b<button>no</button>", "a\nb"),
        ("<nav>only a menu</nav>", ""),
        ("<script>never closed<p>no", ""),
    ],
)
def test_converts_html_to_text_lines(source, text):
    assert article_text(Page(source)) == text


@pytest.mark.parametrize(
    "source",
    [
        f"<header><h1>Site</h1></header><main>{_ARTICLE_HTML}</main><aside>More</aside><footer>C</footer>",
        f"<article>{_ARTICLE_HTML}<div class=ad-slot>Buy</div><form>Mail</form><footer>By</footer>",
        f"<article>{_ARTICLE_HTML}</article><div id=comments><article><p>{'Long. ' * 50}</article></div>",
        f"<article><h2>Teaser</h2></article><article class='post tag-social'>{_ARTICLE_HTML}</article>",
        f"<form><div class=sidebar-layout><div>{_ARTICLE_HTML}</div><div class=sidebar>More</div></form>",
        f"<div class=cookieNotice>Accept</div><ul>{_NAV_LINKS_HTML}</ul>{_ARTICLE_HTML}<p role=contentinfo>C",
        f"<div>Welcome</div><div>{_ARTICLE_HTML}</div><div><p>A reader says hello.</div>",
        _ARTICLE_HTML.replace(
            "<h1>Title</h1>", "<article><header><h1>Title</h1></header>"
        ),
        _ARTICLE_HTML.replace(
            "<h1>Title</h1>", "<div>Hi</div><div><header><h1>Title</h1></header>"
        ),
        _ARTICLE_HTML.replace("<p>", "<article><p>"),
        f"<div class=sidebar-left><article>{_ARTICLE_HTML}</article></div><footer>{'Legal. ' * 50}",
    ],
)
def test_removes_boilerplate_using_markup_only(source):
    assert article_text(Page(source)) == _ARTICLE_TEXT


@settings(deadline=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = article_text(Page("".join(fragments)))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_removes_recurring_div_but_keeps_recurring_paragraph():
    page = Page(f"<div>{_ARTICLE_HTML}<div>Subscribe</div><p>A saying.</p></div>")
    recurring_digests = {element.digest for element in page.elements[-2:]}
    assert article_text(page, recurring_digests) == f"{_ARTICLE_TEXT}\nA saying."
    assert (
        article_text(page, recurring_digests, fixed=recurring_digests) == _ARTICLE_TEXT
    )


def make_site_page(page_id, body):
    """Wrap ``body`` in a site template that markup alone cannot distinguish from the article."""
    return (
        f"<div><div>Welcome to our site</div><div class=x1>Offer {page_id % 2} of the week</div>"
        f"{body}<p>Thanks for reading.</p><div><p>Imprint</p><p>Privacy</p></div></div>"
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_removes_repeated_subtrees_per_host(request, session):
    cases = []
    for i in range(12):
        lines = [
            generate_text(i, 30),
            *["A quotation that a few articles share."] * (i < 3),
        ]
        page = make_site_page(i, "".join(f"<p>{line}</p>" for line in lines))
        cases.append((i, f"https://User@Site.example:80/{i}", page, "\n".join(lines)))
    cases += [cases[0], (None, "http://site.example", *cases[1][2:])]
    footer_html = "<p>Thanks for reading.</p>"
    cases += [
        (20 + n, "http://copies.example/", footer_html, "Thanks for reading.")
        for n in range(8)
    ]
    cases += [
        (30 + n, None, f"<p>{n}{footer_html}", f"{n}\nThanks for reading.")
        for n in range(8)
    ]
    cases += [(40, "no url", None, ""), (41, "http://site.example/", "", "")]
    cases += [(42, "http://deep.example/", "<div>é " * 30_000, "\n".join("é" * 30_000))]

    pages_df = table(
        request.getfixturevalue(session), [case[:3] for case in cases], _PAGES_SCHEMA
    )
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert row_counts(extract_main_text(pages_df)) == expected


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_removes_div_shared_by_two_pages_regardless_of_host_size(request, session):
    def make_page(page_id, offer_id):
        offer_html = f"<div class=x1>Offer {offer_id} of the week</div>"
        return f"<article><p>{generate_text(page_id, 30)}</p>{offer_html}</article>"

    rows = [(n, f"http://big.example/{n}", make_page(n, n // 2)) for n in range(301)]
    rows.append((301, "http://other.example/", make_page(301, 0)))
    expected_texts = [generate_text(n, 30) for n in range(302)]
    # These two offers are kept because each occurs only once on its host.
    expected_texts[300] += "\nOffer 150 of the week"
    expected_texts[301] += "\nOffer 0 of the week"

    result_df = extract_main_text(
        table(request.getfixturevalue(session), rows, _PAGES_SCHEMA)
    )
    assert row_counts(result_df, "page_id", "text") == Counter(
        enumerate(expected_texts)
    )


def test_removes_article_div_repeated_in_sidebar_of_another_page(spark):
    offer_html = "<div class=x1>Offer of the week</div>"
    rows = [
        (0, "http://site.example/0", f"<article>{_ARTICLE_HTML}{offer_html}</article>"),
        (
            1,
            "http://site.example/1",
            f"<article><p>Another story.</article><aside>{offer_html}</aside>",
        ),
    ]
    result_df = extract_main_text(table(spark, rows, _PAGES_SCHEMA))
    assert row_counts(result_df, "page_id", "text") == Counter(
        enumerate([_ARTICLE_TEXT, "Another story."])
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], _PAGES_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_generated_pages(spark):
    data_dir = get_corpus_dir("sf0.1")
    text_by_page_id = dict(
        queries.main_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text_by_page_id[page.page_id] == "\n".join(filter(None, lines))
