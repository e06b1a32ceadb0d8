"""Test full article extraction, boilerplate removal and per-host voting on content paths."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clientloom.llm.html_blocks import Page
from clientloom.llm.html_extraction import extract_main_text, learn_host_paths
from clientloom.llm.queries import page_texts
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support.rows import assert_same_rows, read_rows, rows_of

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def create_pages_df(spark, rows: list[tuple]):
    records = [dict(zip(PAGE_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, PAGE_SCHEMA))
    )


def extract_best_container_text(markup: str) -> str:
    page = Page(markup)
    best = page.best_container()
    return page.text(page.containers_at(best.path)) if best else ""


def make_unlabelled_page(page_number: int, article: str, comments: str) -> str:
    """Render a page from a template with non-semantic class names."""
    return (
        f'<body><div class="w"><div class="k"><a href="/">Home</a></div>'
        f'<div class="q-{page_number} z{page_number % 2}"><p>{article}</div><div class="r"><p>{comments}</div>'
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<main><h1>A &amp; B</h1><p>c\n  d<b>e</b><br>f &#233;&lt;p&gt;",
            "A & B\nc de\nf é<p>",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><p title="a>b">yes<!-- <p>no -->',
            "yes",
        ),
        (
            "<nav>menu</nav><header>site</header><p>text<aside>more</aside><footer>end",
            "text",
        ),
        (
            '<main><p>a<div class="ad">buy</div><p>b<form>mail</form><div id="comments">c',
            "a\nb",
        ),
        (
            "<article><header><h1>Title</h1></header><p>body text</article>",
            "Title\nbody text",
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>body text</div></form>',
            "T\nbody text",
        ),
        (
            "<article><section><p>long first part</section><section><p>end",
            "long first part\nend",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p>1 < 2",
            "a\nb\nc\nd\n1 < 2",
        ),
        ("<p>a <span hidden>b</span><a href=x/>link</a><svg/> c</div></p>", "a link c"),
        (
            '<div class="p"><p>one</div><div class="ad">x</div><div class="p"><p>two',
            "one\ntwo",
        ),
        ("<main><p>a <a>b</a><div><a>c</a> | <a>d</a> | <a>e</a></div>", "a b"),
        (
            '<main><h2 id="related-work">Work</h2><p>text<h2 id="comments">3 replies',
            "Work\ntext",
        ),
        ('<pre>x = 1 <i><span class="comment"># one</span></i></pre>', "x = 1 # one"),
        (
            '<main><p>a<div class="cookieBanner">b</div><div id="userComments">c</div>',
            "a",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href='x", "cut"),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_best_container_text(markup) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_best_container_text("<article>" + "<div>x" * 20_000) == "\n".join(
        "x" * 20_000
    )
    assert extract_best_container_text(
        "<p><b>x<br>" * 20_000 + "</i>" * 20_000
    ) == "\n".join("x" * 20_000)


def test_decodes_character_references_of_any_length():
    assert (
        extract_best_container_text(
            f"<p>&#{'0' * 5000}233; &#{'9' * 5000}; &#0; &#xe9;"
        )
        == "é \ufffd \ufffd é"
    )


@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <div> </div> <li> <a <!-- ' \" = x &".split())
    )
)
def test_handles_malformed_markup(fragments):
    assert "  " not in extract_best_container_text(" ".join(fragments))


@pytest.mark.usefixtures("cramped")
def test_host_path_overrides_page_dominated_by_comments(spark):
    outlier_page = make_unlabelled_page(77, "short article", prose(300, seed=1))
    typical_pages = [
        make_unlabelled_page(n, prose(200, seed=n), "thanks") for n in range(30)
    ]
    rows = [
        (n, f"https://www.Site.example/{n}", page)
        for n, page in enumerate(typical_pages)
    ]
    texts = [prose(200, seed=n) for n in range(30)]
    for row, text in [
        ((30, "http://site.example:80/x", outlier_page), "short article"),
        ((31, "http://lone.example/x", outlier_page), prose(300, seed=1)),
        ((32, "http://site.example/other-template", "<main>own choice"), "own choice"),
        ((33, "http://site.example/", None), ""),
        ((34, None, "<p>no url"), "no url"),
        ((None, "junk", ""), ""),
        (rows[0], texts[0]),
    ]:
        rows.append(row)
        texts.append(text)
    expected = [
        {"page_id": row[0], "url": row[1], "text": text}
        for row, text in zip(rows, texts)
    ]
    assert_same_rows(
        extract_main_text(create_pages_df(spark, rows)).drop("path", "by_host"),
        expected,
    )
    expected_paths = [{"host": "site.example", "paths": ["body>div.w>div.q-#"]}]
    assert rows_of(learn_host_paths(create_pages_df(spark, rows))) == expected_paths


def test_learns_separate_path_per_host_template(spark):
    flat = "<p>the whole text"
    nested = "<p>teaser</p><article><p>the whole text</article>"
    rows = [
        (n, "http://site.example", page)
        for n, page in enumerate([flat] * 5 + [nested] * 3)
    ]
    actual = (
        extract_main_text(create_pages_df(spark, rows))
        .select("text", "by_host")
        .distinct()
    )
    assert actual.collect() == [("the whole text", True)]


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_rows(sample, "pages")
    }
    actual = rows_of(page_texts(spark, sample))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
