"""HTML text extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.html_blocks import split_blocks
from cardmart.llm.html_text import extract_main_text
from cardmart.llm.queries import page_texts
from tests.llm.support import collect_by_id, make_large_vocab_text, make_text
from tests.support import make_dataframe, get_executed_plan

LONG = make_text(1, 60)
OTHER = make_text(2, 60)
MEDIUM = make_text(3, 20)
KEYWORDS = make_large_vocab_text(4, 60)
NAV_LINKS_HTML = "<div><a href=/a>Home</a> | <a href=/b>About us</a></div>"


def make_html_paragraphs(*texts):
    return "".join(
        text if text is NAV_LINKS_HTML else f"<p>{text}</p>" for text in texts
    )


PAGE_CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (
        f"<nav>{LONG}</nav>{NAV_LINKS_HTML}<footer>{OTHER}</footer>",
        [],
    ),
    "short between good": (
        make_html_paragraphs(LONG, "Yes.", "No.", OTHER),
        [LONG, "Yes.", "No.", OTHER],
    ),
    "short between bad": (
        make_html_paragraphs(LONG, NAV_LINKS_HTML, "Share", MEDIUM, NAV_LINKS_HTML),
        [LONG],
    ),
    "short between good and bad": (
        make_html_paragraphs("Menu", LONG, "Top", NAV_LINKS_HTML),
        [LONG],
    ),
    "up to the farthest near-good": (
        make_html_paragraphs(LONG, "So:", MEDIUM, "Top", NAV_LINKS_HTML),
        [LONG, "So:", MEDIUM],
    ),
    "few stop words": (make_html_paragraphs(KEYWORDS, LONG), [LONG]),
    "headings belong to what follows": (
        f"<h2>Title</h2><p>{LONG}<h2>More</h2>{NAV_LINKS_HTML}",
        ["Title", LONG],
    ),
    "a short article": (
        "<div>Hello</div><article><p>Yes.<p>a | b</article><div>Bye</div>",
        ["Yes.", "a | b"],
    ),
    "prose outside the article": (
        f"<div>{OTHER}</div><main><article>{LONG}</article>{MEDIUM}</main>",
        [OTHER, LONG, MEDIUM],
    ),
    "short lines outside the article": (
        f"<main><div>News</div><article>{LONG}</article><div>Top</div></main>",
        [LONG],
    ),
    "a story in main beside a teaser": (
        f"<main><p>{MEDIUM}<p>Yes.</main>{NAV_LINKS_HTML}<article><h1>Teaser</h1></article>",
        [MEDIUM, "Yes.", "Teaser"],
    ),
    "an undeclared story beside a teaser": (
        f"<article>{OTHER}</article>{NAV_LINKS_HTML}<div><h2>Title</h2><p>{LONG}<p>Yes.</div><div>Top</div>",
        [OTHER, "Title", LONG, "Yes."],
    ),
    "furniture in the article": (
        f"""<header><h1>Site</h1></header><div id="cookie-notice">{OTHER}</div>
        <article><header><h1>Title</h1></header><p>Before.</p><div class="ad">{OTHER}</div><p>After.</p>{NAV_LINKS_HTML}
        <p>{LONG} <span class="share">Share</span></p><form><p>{OTHER}</p></form><aside>{OTHER}</aside>
        <section class="comments"><article>{OTHER}</article></section></article>""",
        ["Title", "Before.", "After.", LONG],
    ),
    "paragraphs beside a good one": (
        f"<div><p>Menu</div><div><p>Yes.<p>{LONG}<p>{KEYWORDS}<p>No.</div><div><p>Top</div>",
        ["Yes.", LONG, KEYWORDS, "No."],
    ),
    "content among misleading names": (
        f'<div id="sidebar-wrap"><main><p class="post comments-open">{LONG}',
        [LONG],
    ),
    "a layout class": (
        f'<body class="sidebar"><div class="has-sidebar"><p>{LONG}</div>',
        [LONG],
    ),
    "a form around the page": (
        f"<form>{NAV_LINKS_HTML}<main><p>{LONG}</p></main><p>{MEDIUM}</form>",
        [LONG],
    ),
    "a very long page": (
        make_html_paragraphs(*[LONG, "Yes."] * 3000, LONG),
        [*[LONG, "Yes."] * 3000, LONG],
    ),
    "deep nesting": ("<div><b>" * 20_000 + LONG + "</i>" * 20_000, [LONG]),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_dataframe(
        spark,
        "name string, html string",
        *((name, page) for name, (page, _) in PAGE_CASES.items()),
    )
    return collect_by_id(extract_main_text(pages_df), "name")


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].text == "\n".join(PAGE_CASES[name][1])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F642; &copy</p>", ["a &lt; b é🙂 ©"]),
        (
            "<P>in<B>line</B>\n\t text<br>goes on<br> <br>anew",
            ["inline text goes on", "anew"],
        ),
        (
            '<title>t</title><script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<p hidden>no<p style="display: none">no<p title="a > b">1 < 2', ["1 < 2"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            ["one", "two", "a", "b"],
        ),
        ('<![weird[ x ]]><p>cut short <a href="/x', ["cut short"]),
        ("plain R&D", ["plain R&D"]),
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?[]-&#;='\" \nax1",
                "<p>",
                "</p>",
                "<br>",
                "<script>",
                "<a href>",
                "<nav>",
            ]
        )
    )
)
def test_split_blocks_handles_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = make_dataframe(
        spark, "html string, text int, blocks int", *[(f"<p>{LONG}", 1, 2)] * 2
    )
    assert (
        extract_main_text(pages_df).select("text", "blocks").collect()
        == [(LONG, 2)] * 2
    )
    assert extract_main_text(pages_df.where("text = 0")).collect() == []


def test_page_texts_extracts_articles_without_shuffle(spark, medium_dir):
    texts_df = page_texts(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(texts_df)
    rows_by_id = collect_by_id(texts_df, "page_id")
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n".join(filter(None, lines))
        assert rows_by_id[page.page_id][1:] == (page.url, text, len(text))


def test_extraction_precision_and_recall_with_teaser_and_no_semantic_tags(
    spark, medium_dir
):
    articles = collect_by_id(page_texts(spark, medium_dir), "page_id")
    replace_tags_expr = "regexp_replace(html, '<(/?)(article|nav|footer)>', '<$1div>')"
    add_teaser_expr = f"replace({replace_tags_expr}, '<body>', '<body><article><h1>Teaser</h1></article>') AS html"
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet").selectExpr(
        "page_id", add_teaser_expr
    )
    matched_chars = expected_chars = extracted_chars = 0
    for page in extract_main_text(pages_df).collect():
        extracted_lines = set(page.text.split("\n"))
        expected_lines = set(articles[page.page_id].text.split("\n"))
        matched_chars += sum(map(len, extracted_lines & expected_lines))
        expected_chars += sum(map(len, expected_lines))
        extracted_chars += sum(map(len, extracted_lines))
    assert matched_chars > 0.95 * expected_chars
    assert matched_chars > 0.95 * extracted_chars
