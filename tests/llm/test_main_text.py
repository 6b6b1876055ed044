"""All HTML pages in these tests are synthetic, and some are intentionally malformed."""

import html
import re

from rainledger.llm import queries
from rainledger.llm.main_text import extract_main_text
from rainledger.llm.tables import read_table
from tests.llm.corpus import to_multiset, generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, rows):
    pages = table(spark, PAGE_SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    return [row.text for row in sorted(extract_main_text(pages).collect())]


def make_unlabelled_page(paragraphs, n=0):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return (
        f"<div><div>Home</div><div>Archive</div></div><div>Offer number {n % 2}</div><div><p>"
        + "<p>".join(paragraphs)
        + "<div><p>Liked it?<p>Tell all your friends.</div></div><div>Made in Dunmarsh</div>"
    )


def test_removes_repeated_subtrees_per_host(spark, without_broadcasts):
    shared_text = "Many articles repeat this old saying."
    articles = [
        [generate_text(n, 40), generate_text(-n, 30), *[shared_text][: n % 2]]
        for n in range(1, 15)
    ]
    rows = [
        (f"http://A.example/{n}", make_unlabelled_page(article, n))
        for n, article in enumerate(articles)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*rows, ("http://b.example/", rows[0][1])]
    )
    assert texts == ["\n".join(article) for article in articles]
    assert other_host_text.startswith("Home\nArchive\n") and other_host_text.endswith(
        "Made in Dunmarsh"
    )


def test_detects_templates_per_site_section(spark):
    notice = "Our news desk is open every weekday."
    articles = [[generate_text(n, 40), generate_text(-n, 30)] for n in range(1, 21)]
    bodies = [[*article, notice] for article in articles[:15]] + articles[15:]
    urls = [
        f"http://a.example/en/{'news' if n < 14 else 'blog'}/{n}/" for n in range(20)
    ]
    texts = extract_texts(
        spark, zip(urls, ("<article><p>" + "<p>".join(body) for body in bodies))
    )
    assert texts == ["\n".join(body) for body in articles[:14] + bodies[14:]]


def test_detects_template_for_rare_layout(spark):
    articles = [generate_text(n, 40) for n in range(400)]
    pages = [
        f"<div>Made in Dunmarsh</div><div><p>{article}</div>"
        for article in articles[:6]
    ]
    pages += [f"<article><p>{article}</article>" for article in articles[6:]]
    rows = [(f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    assert extract_texts(spark, rows) == articles


def test_preserves_body_when_host_has_only_duplicate_pages(spark):
    article = [generate_text("a", 60), generate_text("b", 60)]
    exact_duplicates = [
        (f"http://a.example/{n}", f"<p>{article[0]}<p>{article[1]}") for n in range(9)
    ]
    near_duplicates = [
        (f"http://b.example/{n}", make_unlabelled_page([*article, generate_text(n, 9)]))
        for n in range(9)
    ]
    bodies = [
        [*article, generate_text(n, 9), "Liked it?", "Tell all your friends."]
        for n in range(9)
    ]
    assert extract_texts(spark, exact_duplicates + near_duplicates) == [
        "\n".join(body) for body in [article] * 9 + bodies
    ]


def test_strips_markup_and_tagged_boilerplate(spark):
    cases = {
        "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->Text": "Text",
        "<P>a <b>b</b>c\n\t d&nbsp;&amp;amp; &#x1F600;&lt;p&gt;<BR>e": "a bc d &amp; 😀<p>\ne",
        "<p title='a > b'>1 < 2 <p><b>b<p>next</i></p>loose</p>on": "1 < 2\nb\nnext\nloose\non",
        "<nav>m</nav><div>x</div><article><h1>H</h1><div class='top ad'>a</div>T</article>": "H\nT",
        "<article><header><h1>H</h1>by N</header>T<footer>f</footer><form>q</form>": "H\nT",
        "<h1>H</h1><article>T</article><section id=comments><article>c</article>": "H\nT",
        "<header><h1>Site</h1></header><main><p>T</main><div role=dialog>Cookies?</div>": "T",
        "<form><div class='has-sidebar'><h1>H</h1><p>Text</div><aside>s</aside>": "H\nText",
        "<div><a href=/>Home</a></div><div><p>See <a href=/>this</a> here.</div>": "See this here.",
        "<article>T<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><ul><li>x<li>y</ul>": "T\nx\ny",
        "<p>a<span hidden><span>x</span>y</span>b<button>go<p>z</p></button><svg></p>c": "ab\nc",
        "<div><h1>H</h1><div class=x><p>Text</div></div><div class=y><p>Hi!</div>": "H\nText",
        "<div>z</div><div><div class=x><h1>H</h1><p>One</div><div class=x><p>2</div>": "H\nOne\n2",
        "<div id=topCookieBar>Cookies?</div><div class=commentary>T</div>": "T",
        "<article>T<div><h2>2 Comments</h2><article>Nice!</article></div></article>": "T",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc",
        "<nav>m</nav><article></article><div>x</div>": "",
        "<p>cut off <a href='x": "cut off",
        "<p>a<script>never closed": "a",
        "&#" + "9" * 5000 + ";": "�",
    }
    assert (
        dict(zip(cases, extract_texts(spark, [(None, page) for page in cases])))
        == cases
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 20) for n in range(10_000)]
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "", ""),
        (3, "no host", "<div>" * 30_000 + "deep", "deep"),
        (4, "http://a.example/", "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "http://a.example/", "<" * 100_000, "<" * 100_000),
        *[(None, "http://a.example/", "<p>again", "again")] * 6,
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    )
    assert to_multiset(result.drop("template_chars")) == to_multiset(
        (*row[:2], row[3]) for row in rows
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    folder = sample_tables / "sf0.1"
    pages = dict(read_table(spark, folder, "pages")["page_id", "html"].collect())
    result = queries.page_texts(spark, folder).collect()
    assert len(result) == len(pages) and any(row.template_chars for row in result)
    for row in result:
        article = (
            pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
