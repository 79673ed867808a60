"""Tests for boilerplate removal. All pages are synthetic, and some are deliberately malformed."""

import re
from html import unescape

from pyspark.sql.functions import lit, regexp_replace

from boxledger.llm.jobs import page_texts, read_corpus_table
from boxledger.llm.site_templates import extract_main_text
from tests.llm.corpus import collect_by_id, prose

SCHEMA = "page_id long, url string, html string"


def extract(spark, pages: list[tuple]) -> list[tuple]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [
        tuple(row[2:])
        for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def unmarked_page(page_id: int, body: str) -> str:
    """Build a page with no tags or classes that distinguish boilerplate from main content."""
    return (
        f'<div class="c{page_id}"><div>The <b>Daily</b>{" " * page_id} Example</div>'
        f"<p>Since 1900</div><div><h1>Story {page_id}</h1>{body}<p>Thanks for reading.</p></div>"
        f"<table><tr><td>Imprint<td>Terms</table>"
    )


def test_repeated_boilerplate_is_removed_per_host(spark):
    def make_body(page_id: int) -> str:
        return f"<p>Text <b>of</b> {page_id}.</p>" + "<p>Now and then.</p>" * (
            page_id < 4
        )

    pages = [(f"http://A.test/{n}", unmarked_page(n, make_body(n))) for n in range(20)]
    other_host_pages = [
        (url, unmarked_page(0, "")) for url in ("http://b.test/", None, "no host")
    ]
    results = extract(spark, pages + other_host_pages)
    assert results[:20] == [
        (f"Story {n}\nText of {n}." + "\nNow and then." * (n < 4), 3) for n in range(20)
    ]
    assert results[20:] == [("Story 0\nThanks for reading.", 0)] * 3


def test_template_slots_with_varying_text_are_detected_by_structure(spark):
    def make_story(page_id: int) -> list[str]:
        return (
            [" ".join(prose(60, page_id).split()), f"End {page_id}"]
            if page_id
            else ["Brief", "0"]
        )

    def make_page(page_id: int) -> str:
        teasers = "".join(f"<p>Teaser {page_id}.{n}" for n in range(1 + page_id % 3))
        return (
            f"<div><h2>Head {page_id}</h2></div><div class='x{page_id}'>Offer {page_id}</div>"
            f"<div><p>{'<p>'.join(make_story(page_id))}</div><div class='more'>{teasers}</div>"
        )

    *results, single_page_result = extract(
        spark, [(f"x://{n // 10}/", make_page(n)) for n in range(11)]
    )
    assert results == [("\n".join([f"Head {n}", *make_story(n)]), 2) for n in range(10)]
    assert "Offer 10" in single_page_result[0] and single_page_result[1] == 0


def test_structure_shared_with_main_content_is_not_a_template_slot(spark):
    stories = [(" ".join(prose(60, n).split()), f"Last words {n}") for n in range(9)]
    pages = [
        ("x://a/", "<div>{}</div><div>{}</div>".format(*story)) for story in stories
    ]
    assert extract(spark, pages) == [("\n".join(story), 0) for story in stories]


def test_article_text_is_removed_only_if_shared_by_nearly_all_articles(spark):
    def make_page(page_id: int) -> str:
        stock_phrase = "<p>A stock phrase.</p>" * (page_id % 2)
        return f"<article><p>Text {page_id}</p>{stock_phrase}<div>Follow us!</div></article>"

    texts = [
        text
        for text, _ in extract(spark, [("x://a/", make_page(n)) for n in range(10)])
    ]
    assert texts == [f"Text {n}" + "\nA stock phrase." * (n % 2) for n in range(10)]


def test_duplicate_pages_are_not_treated_as_a_template(spark):
    ad_pages = [
        ("x://a/", f'<p class="ad">Offer {n}</p><p>The only story.</p>')
        for n in range(9)
    ]
    article_pages = [
        ("x://b/", f"<p>Hour {n}</p><article>The only story.</article>")
        for n in range(9)
    ]
    assert extract(spark, ad_pages + article_pages) == [("The only story.", 0)] * 18


def test_article_versions_retain_shared_text(spark):
    def make_article(version: int) -> str:
        return f"<article><h1>Storm</h1><p>The story so far.</p><p>Update {version}</p></article>"

    results = extract(spark, [("x://a/", make_article(n)) for n in range(9)])
    assert results == [(f"Storm\nThe story so far.\nUpdate {n}", 0) for n in range(9)]


def test_single_page_extraction(spark):
    long_text = prose(100_000, 1).replace("\n", " ")
    links = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
    cases = {
        None: "",
        "": "",
        "just\n  text": "just text",
        "<P>a &lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;c < d<br>e<b>f": "a <b> &amp; éé c < d\nef",
        '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a': "a",
        '<p title="a > b">kept<p>also<script>never closed': "kept\nalso",
        "<p>a</i></div>b<a href='cut off": "a\nb",
        "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f": "a",
        '<p>a<div id="cookieBanner">c</div><div class="x comments"><article>r</article></div>': "a",
        "out<main>m<article><header><h1>t</h1></header>a<footer>f</footer></article>": "t\na",
        '<p>out<div role="main"><p>a<p hidden>b<p class="shadow lead">c</div>': "a\nc",
        '<form><div class="has-sidebar"><h1>T</h1>a<p class="sidebar">s</div></form>': "T\na",
        f'<ul>{links}</ul><p>See <a href="/">this</a>.</p><ul><li>a<li>b</ul>': "See this.\na\nb",
        "<div><div><h1>T</h1>By me</div><p>The whole story.</div><div>Nice!": (
            "T\nBy me\nThe whole story."
        ),
        "<article><h1>T</h1>a</article><article>Nice!</article>": "T\na",
        "<nav>n</nav><p>out</p><article></article>": "",
        "<div><b>" * 20_000 + "deep": "deep",
        "<" * 50_000 + "&#" + "9" * 5000 + ";": "<" * 50_000 + "\ufffd",
        f"<p>{long_text}</p>": long_text,
    }
    results = extract(spark, [(None, html) for html in cases])
    assert [text for text, _ in results] == list(cases.values())


def test_multi_block_article_is_fully_extracted(spark):
    intro = " ".join(["one"] * 100)
    body = " ".join(["two"] * 150)
    title_section = f"<section><h1>T</h1><p>{intro}</p></section>"
    full_text = f"T\n{intro}\n{body}"
    cases = {
        f"<main>{title_section}<section><p>{body}</p></section></main><p>out": full_text,
        f"<div role=main>{title_section}<div>End</div></div>": f"T\n{intro}\nEnd",
        f"<div><main><h1>T</h1>a</main><p>{body}</div>": "T\na",
        f"{title_section}<main>{body}</main><p>out": full_text,
        f"{title_section}<section><p>{body}</p></section><div>Imprint</div>": full_text,
        f"<div>{title_section}</div><div class=ad>Offer</div>{body}<div class=comments><p>{intro}": full_text,
        f"{title_section}<div>Part 2</div><p>{body}<ul><li>End</ul>": f"T\n{intro}\nPart 2\n{body}\nEnd",
        f"<div>The Site</div><p>{body}</p>{title_section}": f"{body}\nT\n{intro}",
    }
    results = extract(spark, [(None, html) for html in cases])
    assert [text for text, _ in results] == list(cases.values())


def test_edge_case_rows(spark):
    pages_df = spark.createDataFrame([(None, "x://a/", "<p>a")] * 2, SCHEMA)
    colliding_cols = {name: lit(1) for name in ("text", "host", "row", "recurring")}
    result = extract_main_text(pages_df.withColumns(colliding_cols)).collect()
    assert result == [(None, "x://a/", 1, 1, 1, "a", 0)] * 2
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, data_root):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    data_dir = str(data_root / "sf0.1")
    pages = collect_by_id(
        read_corpus_table(spark, data_dir, "pages"), "html", "page_id"
    )
    assert collect_by_id(page_texts(spark, data_dir), "text", "page_id") == list(
        map(extract_article, pages)
    )


def test_extracts_sample_articles_by_frequency_without_semantic_markup(
    spark, data_root
):
    replacements = {
        "<(nav|article|footer)>": "<div class=some$1>",
        "</(nav|article|footer)>": "</div>",
        'class="ad"': "class=box",
        "<(/?)h1>": "<$1h3>",
        r"<(/?)a\b": "<$1span",
    }
    unmarked_df = pages_df = read_corpus_table(spark, str(data_root / "sf0.1"), "pages")
    for pattern, replacement in replacements.items():
        unmarked_df = unmarked_df.withColumn(
            "html", regexp_replace("html", pattern, replacement)
        )
    actual, expected = (
        collect_by_id(extract_main_text(df), "text", "page_id")
        for df in (unmarked_df, pages_df)
    )
    assert actual == expected
