import re
from html import unescape

from airside.llm.html_blocks import split_blocks
from airside.llm.jobs import page_texts
from airside.llm.main_text import extract_main_text
from airside.sources.literals import create_literal_df
from tests.llm.support import (
    collect_by_id,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
PARAGRAPHS = [generate_text(40, seed) for seed in range(3)]
BODY = "".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS)


def extract_texts(spark, htmls: list[str], url: str | None = None) -> list[str]:
    pages = create_literal_df(
        spark, [(n, url, html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages), "page_id", "text"
        )
    ]


def test_split_blocks_handles_malformed_and_edge_case_html():
    html = """<!DOCTYPE html><title>No</title><script>"</p>"</script><!-- <p>no</p> -->
        <P title="a > b">Fish&nbsp;&amp;\n <b>chi</b>ps &lt;b&gt;<br>1 < 2<ul><li>one<li>two</ul>
        </div></b>loose &#233;<style>p {}</style><p class=last>open <a href="x"""
    assert [(block.place.path, block.text) for block in split_blocks(html)] == [
        ("/p/", "Fish & chips <b> 1 < 2"),
        ("/ul/li/", "one"),
        ("/ul/li/", "two"),
        ("/", "loose é"),
        ("/p.last/", "open"),
    ]


def test_extracts_article_with_or_without_semantic_markup(spark):
    links = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))
    comments = "".join(
        f"<div><p>{generate_text(40, seed)}</div>" for seed in range(10, 30)
    )
    generic_html = f"""<div id=a><ul>{links}</ul></div><div id=b>Buy now, it is cheap!</div>
        <div id=c><h2>Title</h2>{BODY}<div>Buy this too!</div><ul><li>A point</ul>
        <ol>{links}</ol></div><div id=d>{comments}</div>"""
    h1_html = f"""<div id=a><p>{generate_text(160, seed=9)}</div>
        <div id=b><h1>Title</h1><div>{BODY}<p>A point</div><div id=c>{comments}</div></div>"""
    semantic_html = f"""<body class=sidebar><header>{BODY}</header><div class=cookieNotice>{BODY}</div>
        <div class="page has-sidebar"><article><header><h1>Title</h1>By somebody</header>{BODY}
        <div class="ad-slot">{BODY}</div><table><tr><td>A point</table><p hidden>Unseen</article>
        <aside>{BODY}</aside></div><section id=comments><article>{BODY * 9}</article></section>
        <form>{BODY}</form><footer>{BODY}"""
    article = " ".join(["Title", *PARAGRAPHS, "A point"])
    assert extract_texts(spark, [generic_html, h1_html, semantic_html]) == [article] * 3


def test_uses_same_site_pages_to_identify_short_article(spark):
    render_page = (
        "<div id=x>Our shop is open, so come in!</div><div id=y>{}</div>".format
    )
    htmls = [render_page("<p>Closed"), *[render_page(BODY)] * 5]
    assert extract_texts(spark, htmls, "https://one.example/")[0] == "Closed"
    assert extract_texts(spark, htmls, None)[0] == "Our shop is open, so come in!"


def test_handles_edge_case_pages(spark):
    long_text = generate_text(60_000, seed=5)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (3, "//a.example", "<nav>Only a menu</nav><article></article>"),
        (4, None, "<div>" * 5_000 + long_text),
        (5, None, "Bare text"),
        (5, None, "Bare text"),
        (None, None, "<div id=a>A tie.</div><div id=b>A tie.</div>"),
    ]
    pages = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    assert collect_sorted_tuples(extract_main_text(pages), "page_id", "text") == [
        *[(n, "") for n in (1, 2, 3)],
        (4, long_text),
        *[(5, "Bare text")] * 2,
        (None, "A tie. A tie."),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_match_article_elements_in_sample_data(spark, supplied):
    def extract_article(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = run_sql(supplied, "FROM pages").to_pylist()
    texts = page_texts(spark, supplied).filter("n_chars = length(text)")
    assert collect_by_id(texts, "text", "page_id") == {
        p["page_id"]: extract_article(p["html"]) for p in pages
    }
