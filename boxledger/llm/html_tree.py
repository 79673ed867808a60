"""Parse an HTML page into text fragments and the elements that span them.

The parser tolerates malformed HTML: unclosed tags, unmatched end tags and truncated pages. It is
iterative, so nesting depth is unlimited.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import xxhash

# Element kinds, inferred from the tag and attributes. FURNITURE marks boilerplate.
PLAIN, ARTICLE, MAIN, HEADER, FURNITURE = range(5)

# Block-level elements; all others are treated as inline.
_BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Start tag -> (sibling tags it implicitly closes, parent tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCKS),
}
_SIBLING_SEARCH_DEPTH = 32

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sharing sidebar"
    " sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_NUMBER = re.compile(r"&#0*+[0-9]{8,};?|(&#)0{8,}(?=[0-9])")


@dataclass(slots=True)
class Element:
    """An HTML element that spans ``pieces[first:end]``.

    ``digest`` is a content hash of the subtree: its tag, its text and its children's digests.
    Attributes and whitespace are excluded because they vary within a template.

    ``shape`` is a structural hash that ignores text. It covers the ``path`` of tags and class names
    from the root, and the distinct child shapes. Shapes are negative and digests are non-negative.
    """

    tag: str
    kind: int
    first: int
    in_content: bool
    path: int = 0
    end: int = 0
    digest: int = 0
    shape: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_title: bool = False
    parts: list[str] = field(default_factory=list)
    child_shapes: set[int] = field(default_factory=set)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCKS


class Page:
    """A parsed HTML page.

    ``pieces`` holds text fragments without newlines, plus a newline at each block boundary.
    ``elements`` holds a root element for the page, followed by the others in start tag order.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.elements = [Element("", PLAIN, 0, False)]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])
        while len(self._open) > 1:
            self._close_last()
        self.elements[0].end = len(self.pieces)

    def _text(self, raw: str) -> None:
        if "&#" in raw:
            raw = _OVERLONG_NUMBER.sub(lambda match: match[1] or "\ufffd", raw)
        text = unescape(raw).replace("\ufeff", "")
        self.pieces.append(text.replace("\n", " "))
        if non_whitespace := "".join(text.split()):
            self._open[-1].parts.append(non_whitespace)
            self._open[-1].n_chars += len(non_whitespace)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            siblings, parents = _IMPLIED_END_TAGS[tag]
            for element in self._open[:-_SIBLING_SEARCH_DEPTH:-1]:
                if element.tag in siblings:
                    self._end(element.tag)
                if element.tag in siblings or element.tag in parents:
                    break
        if tag in _BLOCKS:
            self._end("p")
        elif tag in ("br", "hr"):
            self.pieces.append("\n")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCKS and tag != "a"
        ):
            return
        parent = self._open[-1]
        in_content = parent.in_content or parent.kind in (ARTICLE, MAIN)
        path_hash = xxhash.xxh3_64_intdigest(
            _build_selector(tag, attributes), parent.path
        )
        element = Element(
            tag,
            _classify_element(tag, attributes),
            len(self.pieces),
            in_content,
            path_hash,
        )
        element.has_title = tag == "h1" or element.kind == MAIN
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS or tag == "br":
            while self._open_tags[tag] and self._close_last().tag != tag:
                pass
            self.pieces.append("\n")
        elif self._open_tags[tag]:
            # A misnested inline end tag must not close the enclosing block.
            while not self._open[-1].is_block and self._close_last().tag != tag:
                pass

    def _close_last(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        if element.tag == "a":
            element.n_links, element.n_link_chars = 1, element.n_chars
        if element.n_chars:
            element.digest = (
                xxhash.xxh3_64_intdigest(" ".join([element.tag, *element.parts])) >> 1
            )
            element.parts.clear()
            serialized_shapes = str(sorted(element.child_shapes))
            element.shape = ~(
                xxhash.xxh3_64_intdigest(serialized_shapes, element.path) >> 1
            )
            parent = self._open[-1]
            parent.child_shapes.add(element.shape)
            if element.kind != FURNITURE:
                parent.parts.append(f"<{element.digest}>")
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
            parent.has_title |= element.has_title
        return element


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


@lru_cache(maxsize=1024)
def _build_selector(tag: str, attributes: str) -> str:
    """Join the tag and the words in its class. Digits are dropped, as they are often page IDs."""
    return ".".join(
        [tag, *_WORD.findall(_parse_attributes(attributes).get("class", ""))]
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> int:
    attrs = _parse_attributes(attributes)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    # Ignore a heading's id: it is usually a slug of the text and does not indicate its purpose.
    attr_names = (
        ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "id", "role")
    )
    words = {
        word.lower()
        for name in attr_names
        for word in _WORD.findall(attrs.get(name, ""))
    }
    if words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "header" or words & _HEADER_WORDS:
        return HEADER
    if "article" in (tag, attrs.get("role")):
        return ARTICLE
    return MAIN if "main" in (tag, attrs.get("role")) else PLAIN
