"""Tests for main text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.html_extraction import extract_main_text
from rowgate.llm.page_layout import PageLayout
from rowgate.session import create_small_dataframe
from tests.llm.made_up import sentences


def extract_texts(spark, pages, **options):
    rows = [
        (page_id, f"http://{host}/{page_id}", html)
        for page_id, (host, html) in enumerate(pages)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "a &amp;lt; &#x41;&#0000000066;&nbsp;1 < 2 &bogus;",
            ["a &lt; AB 1 < 2 &bogus;"],
        ),
        ('<script>var t="</p>"</SCRIPT><style>p{}</style><title>t</title>x', ["x"]),
        ("<a title='1 > 0'>x</a><!-- <p>y --><![CDATA[z]]>", ["x"]),
        (
            "<p hidden>x</p><div style='display: none'><p>y</div>z<svg><text>w</text></svg>",
            ["z"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div><table><tr><td>d<td>e", list("abcde")),
        ("<div>a<div>b</div>c</div><p>cut<a href='", ["a", "b", "c", "cut"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in PageLayout(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from([*"<>/!-='&# ", *"p div li td main form script hidden".split()])
    )
)
def test_parses_arbitrary_input_into_trimmed_non_empty_blocks(fragments):
    blocks = PageLayout("".join(fragments)).blocks
    assert all(block.text.strip() == block.text != "" for block in blocks)


@pytest.mark.parametrize("trust_markup", [True, False])
def test_entropy_detects_template_without_semantic_markup(spark, trust_markup):
    def build_page(page_id):
        header = f"{sentences(100, 60)}<div>Visitor {page_id}</div>"
        promo = sentences(200 + page_id % 3, 30)
        article = f"<h1>Title {page_id}</h1><p>{sentences(page_id, 20)}</p><p>Said in every story.</p>"
        return f"<div>{header}</div><div><div>{promo}</div><div>{article}</div></div><div>Ours</div>"

    texts = extract_texts(
        spark, [("a.test", build_page(n)) for n in range(20)], trust_markup=trust_markup
    )
    assert texts == [
        f"Title {n}\n\n{sentences(n, 20)}\n\nSaid in every story." for n in range(20)
    ]


def test_removes_boilerplate_from_single_page_using_semantic_markup(spark):
    html = """<form><div class="page has-sidebar"><header>Site</header><nav>Home</nav>
        <div id="cookie-notice">We bake</div><main><article><header><h1>Title</h1></header>
        <p>One <a href="/x">link</a>.<div class="ad-slot">Buy</div><ul><li>Point</ul>
        <div class="body"><p>Two.</div><footer>Tags</footer></article>
        <section id="comments"><article><p>First!</article></section></main>
        <aside>More</aside><div><a href="/a">Other page</a></div></div></form>"""
    pages = [
        ("a.test", html),
        ("b.test", "<nav>Home</nav>"),
        ("c.test", "Plain"),
        ("d.test", None),
    ]
    assert extract_texts(spark, pages) == [
        "Title\n\nOne link.\n\nPoint\n\nTwo.",
        "",
        "Plain",
        "",
    ]


def test_preserves_article_text_in_duplicate_and_near_duplicate_pages(spark):
    body = sentences(1, 50)
    duplicates = [
        ("a.test", f"<div>Menu</div><div>{text}</div>")
        for text in [body] * 30 + ["Other"]
    ]
    template = (
        f"<article><h1 class='title'>Same</h1><div><p>{body}</div><div>Read {{}}</div>"
    )
    near_duplicates = [("b.test", template.format(n)) for n in range(2)]
    expected = (
        [body] * 30 + ["Other"] + [f"Same\n\n{body}\n\nRead {n}" for n in range(2)]
    )
    assert extract_texts(spark, duplicates + near_duplicates) == expected
