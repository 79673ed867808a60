"""Extract the main text of web pages by removing each site's template.

The first pass hashes the subtrees of every page, and Spark counts the hashes per host. Subtrees
that recur on many of a host's pages form its template, which the second pass removes. Counting
shuffles only hashes, and a host's template is no larger than a few pages regardless of page count.

Each subtree has two hashes. The content hash includes its text and detects static boilerplate. The
shape hash covers only its structure and detects *slots*, such as ads and teasers, whose text varies
between pages. Articles also have recurring shapes, so only shapes outside a page's main content
are counted.

Template detection does not work on hosts with few pages, so elements marked as navigation, ads,
comments and similar are also removed, along with link lists and anything outside a marked article.
A page with no marked article keeps all its prose and loses the short labels around it.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from boxledger.llm.html_tree import ARTICLE, FURNITURE, HEADER, MAIN, Element, Page
from boxledger.llm.url_rules import extract_host
from boxledger.llm.workers import make_text_udf
from boxledger.operators.joins import join_aggregate
from boxledger.sources.folders import store

_EXTRACTED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("n_template_subtrees", pa.int32())]
)
_ARTICLE_SHARE = 1 / 3
# Shorter text may be just a label, such as the site name.
_PROSE_CHARS = 25
# Tags used for page layout rather than for text content.
_CONTAINERS = frozenset(
    "article aside div footer form header main nav section table td".split()
)
_PROSE_TAGS = frozenset("blockquote dd dt figcaption h2 h3 h4 h5 h6 li p pre".split())


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a host's template.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of the host's distinct pages.
    Articles also repeat stock sentences, so subtrees inside a marked article must reach
    ``article_share``, as must slots. An article whose title recurs is treated as one of many
    versions and is kept intact.
    """

    min_pages: int = 4
    min_share: float = 0.3
    article_share: float = 0.8


def find_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``recurring`` and ``pervasive`` subtree hashes of each ``host`` that has any.

    Duplicate pages count once, and pages without a host are ignored.
    """
    hash_subtrees = make_text_udf(pages.sparkSession, _subtree_digests, "array<long>")
    with_host = pages.select(
        extract_host(url).alias("host"), col(html).alias("html")
    ).where("host != ''")
    hashed = with_host.select("host", hash_subtrees("html").alias("digests"))
    content_hash = xxhash64(F.filter("digests", lambda digest: digest >= 0)).alias(
        "content"
    )
    distinct_pages = store(
        hashed.groupBy("host", content_hash).agg(F.max("digests").alias("digests"))
    )

    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("n_pages"))
    subtrees = distinct_pages.select("host", explode("digests").alias("digest"))
    subtree_counts = subtrees.groupBy("host", "digest").count()
    frequent = join_aggregate(
        subtree_counts.where(col("count") >= thresholds.min_pages), page_counts, "host"
    )
    share = col("count") / col("n_pages")
    pervasive = when(share >= thresholds.article_share, col("digest"))
    by_host = frequent.where(share >= thresholds.min_share).groupBy("host")
    return by_host.agg(
        collect_list("digest").alias("recurring"),
        collect_list(pervasive).alias("pervasive"),
    )


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace ``html`` with ``text`` and count the removed subtrees in ``n_template_subtrees``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields empty text, and text is never truncated. A page whose
    URL is null or has no host has no template. All rows are kept, including duplicates, and
    existing columns with the output names are overwritten.
    """
    templates = store(find_templates(pages, thresholds, url, html))
    passthrough = pages.drop(html, *_EXTRACTED_TEXT_TYPE.names)
    row = struct(*(passthrough[i] for i in range(len(passthrough.columns))))
    with_host = pages.select(
        row.alias("row"), extract_host(url).alias("host"), col(html).alias("html")
    )
    extract_udf = make_text_udf(
        pages.sparkSession,
        _extract_main_texts,
        "struct<text: string, n_template_subtrees: int>",
    )
    extracted = extract_udf("html", "recurring", "pervasive").alias("extracted")
    joined = with_host.join(templates, "host", "left")
    return joined.select("row", extracted).select("row.*", "extracted.*")


def _subtree_digests(htmls: pa.Array) -> pa.Array:
    def collect_digests(page: Page) -> list[int]:
        visible = [True] * len(page.pieces)
        elements = _remove_boilerplate(page, visible)
        content_digests = {
            element.digest for element in elements if _is_template_candidate(element)
        }
        return sorted(
            content_digests | _find_shapes_outside_content(page, elements, visible)
        )

    return pa.array(
        [collect_digests(Page(html)) for html in htmls.to_pylist()],
        pa.list_(pa.int64()),
    )


def _extract_main_texts(
    htmls: pa.Array, recurring: pa.Array, pervasive: pa.Array
) -> pa.Array:
    rows = zip(htmls.to_pylist(), recurring.to_pylist(), pervasive.to_pylist())
    texts = [
        _extract_page_text(
            Page(html), set(row_recurring or ()), set(row_pervasive or ())
        )
        for html, row_recurring, row_pervasive in rows
    ]
    return pa.array(texts, _EXTRACTED_TEXT_TYPE)


def _is_template_candidate(element: Element) -> bool:
    return element.is_block and element.n_chars > 0


def _make_visible_length_fn(
    page: Page, visible: list[bool]
) -> Callable[[Element], int]:
    """Return a function giving an element's visible text length, from a snapshot of ``visible``."""
    lengths = (
        len(piece.strip()) * is_visible
        for piece, is_visible in zip(page.pieces, visible)
    )
    prefix_sums = list(accumulate(lengths, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _find_candidate_slots(page: Page, elements: list[Element]) -> list[Element]:
    """Return containers with no headline that neither contain nor lie inside marked content."""
    protected = [
        e for e in elements if e.tag in ("h1", "h2") or e.kind in (ARTICLE, MAIN)
    ]
    outside_content = (
        e for e in page.elements if e.tag in _CONTAINERS and not e.in_content
    )
    return [
        element
        for element in outside_content
        if element.n_chars and not _contains_any(element, protected)
    ]


def _find_shapes_outside_content(
    page: Page, elements: list[Element], visible: list[bool]
) -> set[int]:
    """Return shapes found only outside the innermost container with the title and most text."""
    visible_length = _make_visible_length_fn(page, visible)
    root = page.elements[0]
    candidates = (
        e for e in elements if e.tag in _CONTAINERS and e.has_title == root.has_title
    )
    content_blocks = [
        element
        for element in candidates
        if 2 * visible_length(element) > visible_length(root)
    ]
    if not content_blocks:
        return set()
    overlapping = {
        e.shape
        for e in elements
        if e.first < content_blocks[-1].end and content_blocks[-1].first < e.end
    }
    return {slot.shape for slot in _find_candidate_slots(page, elements)} - overlapping


def _hide_element(element: Element, visible: list[bool]) -> int:
    visible[element.first : element.end] = [False] * (element.end - element.first)
    return element.end


def _remove_boilerplate(page: Page, visible: list[bool]) -> list[Element]:
    """Hide elements that the markup identifies as boilerplate, and return the rest."""
    remaining, deleted_until = [], 0
    for element in page.elements[1:]:
        if element.first < deleted_until:
            continue
        is_boilerplate = element.kind == FURNITURE or (
            element.kind == HEADER and not element.in_content
        )
        # A wrapper with a name like "with-sidebar", or a page-wide form, may contain the article.
        wraps_article = (
            element.has_title and 2 * element.n_chars > page.elements[0].n_chars
        )
        if is_boilerplate and not (
            wraps_article and element.tag in ("div", "form", "main", "article")
        ):
            deleted_until = _hide_element(element, visible)
        else:
            remaining.append(element)
    return remaining


def _extract_page_text(
    page: Page, recurring: set[int], pervasive: set[int]
) -> tuple[str, int]:
    visible = [True] * len(page.pieces)
    elements = _remove_boilerplate(page, visible)
    articles = [element for element in elements if element.kind == ARTICLE]
    articles = [article for article in articles if article.has_title] or articles
    scopes = articles or [element for element in elements if element.kind == MAIN]
    slots = [
        slot
        for slot in _find_candidate_slots(page, elements)
        if slot.shape in pervasive
    ]
    if _has_recurring_title(articles, elements, recurring):
        pervasive = set()
    n_deleted = _delete_template(elements, scopes, recurring, pervasive, visible)
    n_deleted += _delete_slots(slots, recurring, visible)
    scopes = articles or _find_fallback_content(page, elements, scopes, visible)

    lines, emitted_until = [], 0
    for scope in scopes:
        if scope.first >= emitted_until:
            emitted_until = scope.end
            pieces = compress(
                page.pieces[scope.first : emitted_until],
                visible[scope.first : emitted_until],
            )
            lines.extend(" ".join(line.split()) for line in "".join(pieces).split("\n"))
    return "\n".join(filter(None, lines)), n_deleted


def _has_recurring_title(
    articles: list[Element], elements: list[Element], recurring: set[int]
) -> bool:
    """Return whether an article's title recurs, meaning many pages are versions of its text."""
    titles = [element for element in elements if element.tag == "h1"]
    recurring_titles = [title for title in titles if title.digest in recurring]
    return any(_contains_any(article, recurring_titles) for article in articles)


def _delete_template(
    elements: list[Element],
    scopes: list[Element],
    recurring: set[int],
    pervasive: set[int],
    visible: list[bool],
) -> int:
    """Hide template subtrees and link lists, and return the number of template subtrees hidden."""
    n_deleted = deleted_until = article_end = 0
    for element in elements:
        if element.first < deleted_until or not _is_template_candidate(element):
            continue
        if element.kind == ARTICLE:
            article_end = max(article_end, element.end)
        in_article = element.first < article_end
        is_template = element.digest in (pervasive if in_article else recurring)
        if is_template or (_is_menu(element) and not in_article):
            # An article that recurs in full is a duplicate rather than a template, so keep it.
            if not _contains_any(element, scopes):
                deleted_until = _hide_element(element, visible)
                n_deleted += is_template
    return n_deleted


def _delete_slots(
    slots: list[Element], recurring: set[int], visible: list[bool]
) -> int:
    """Hide the outermost slots, and count those whose content hash is not in ``recurring``."""
    n_deleted = deleted_until = 0
    for slot in slots:
        if slot.first >= deleted_until:
            deleted_until = _hide_element(slot, visible)
            n_deleted += slot.digest not in recurring
    return n_deleted


def _find_fallback_content(
    page: Page,
    elements: list[Element],
    main_elements: list[Element],
    visible: list[bool],
) -> list[Element]:
    """Return the content elements of a page with no marked article, in document order.

    Marked main elements are included in full, as is a title block outside them. The title block is
    the innermost block that contains the page's only title and enough of the remaining text. If no
    main element is marked, the title block is expanded to include the surrounding prose.
    """
    visible_length = _make_visible_length_fn(page, visible)
    titles = [
        element
        for element in elements
        if element.tag == "h1" and visible_length(element)
    ]
    if len(titles) != 1 or any(_contains_any(main, titles) for main in main_elements):
        return main_elements or page.elements[:1]
    threshold = visible_length(titles[0]) + _ARTICLE_SHARE * (
        visible_length(page.elements[0]) - visible_length(titles[0])
    )
    enclosing = (
        element
        for element in elements
        if element.is_block and _contains_any(element, titles)
    )
    title_blocks = [
        element for element in enclosing if visible_length(element) > threshold
    ][-1:]
    if main_elements:
        return sorted(
            title_blocks + main_elements,
            key=lambda element: (element.first, -element.end),
        )
    return [
        _expand_to_prose(block, page, elements, visible) for block in title_blocks
    ] or page.elements[:1]


def _expand_to_prose(
    block: Element, page: Page, elements: list[Element], visible: list[bool]
) -> Element:
    """Expand a block to span from the page's first line of prose to its last."""
    visible_length = _make_visible_length_fn(page, visible)
    root = page.elements[0]
    prose = (e for e in elements if e.tag in _PROSE_TAGS and e.n_chars > e.n_link_chars)
    end = max(
        [block.end, *(element.end for element in prose if visible_length(element))]
    )
    if visible_length(replace(root, first=end)) >= _PROSE_CHARS:
        end = root.end

    line_start = n_chars = 0
    for i, piece in enumerate(page.pieces[: block.first]):
        if piece == "\n":
            line_start, n_chars = i, 0
        n_chars += len(piece.strip()) * visible[i]
        if n_chars >= _PROSE_CHARS:
            return replace(block, first=line_start, end=end)
    return replace(block, end=end)


def _is_menu(element: Element) -> bool:
    """Return whether the element is a list of links with at most a caption and separators."""
    non_link_chars = element.n_chars - element.n_link_chars
    return element.n_links > 1 and non_link_chars <= min(
        0.3 * element.n_chars, 20 + 2 * element.n_links
    )


def _contains_any(outer: Element, inner: list[Element]) -> bool:
    """Return whether ``outer`` spans any element of ``inner``, which must be in document order."""
    index = bisect_left(inner, outer.first, key=lambda element: element.first)
    return index < len(inner) and inner[index].end <= outer.end
