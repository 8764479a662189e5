"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its
ancestors with a weight that decays with distance. A container's score is then discounted by its
link density. The highest-scoring container is kept, along with any siblings that look like part of
the same content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tierwise.llm.batches import map_texts
from tierwise.llm.columns import text_or_empty

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUPING_TAGS = set("blockquote dl figure hgroup ol tbody tfoot thead tr ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section table td th".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"hr"}
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# Names that describe an element's state rather than its role.
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_STATE_NAMES = {
    "ad-free",
    "comments-closed",
    "comments-open",
    "menu-open",
    "modal-open",
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section labels in English, German, French and Spanish.
_COMMENTS_PATTERN = "comments?|kommentare|commentaires|comentarios"
_COMMENT_COUNT_LABEL_PATTERN = (
    f"({_COMMENTS_PATTERN}|kommentar|commentaire|comentario|replies|responses)"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?i)(reader )?({_COMMENTS_PATTERN})|\d+ {_COMMENT_COUNT_LABEL_PATTERN}|{_COMMENT_COUNT_LABEL_PATTERN} \(\d+\)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MAX_DEPTH = 64
_FULL_PARAGRAPH_CHARS = 25
_DECLARED_CONTENT_BONUS = 3
_MIN_WRAPPED_CHARS = 140
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the main content of each full HTML page, without boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. A null or empty page, or one with no main content, yields
    an empty string. Malformed HTML is parsed on a best-effort basis. If containers tie on score,
    the first one is used.
    """
    return pages.withColumn(
        "text", map_texts(_extract_text_batch, "string", text_or_empty(html))
    )


@dataclass(eq=False)
class _Element:
    """A block-level element.

    ``is_unseen`` marks hidden elements, ``is_furniture`` marks boilerplate, and ``is_declared``
    marks ``article`` and ``main`` elements and their descendants.
    """

    tag: str
    parent: _Element | None
    classes: str | None = None
    is_unseen: bool = False
    is_furniture: bool = False
    is_declared: bool = False
    has_title: bool = False
    opens_comments: bool = False
    parts: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    is_kept: bool = False

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        bonus = _DECLARED_CONTENT_BONUS if self.is_declared else 1
        return self.points * bonus * (1 - self.link_density())

    def is_prose(self) -> bool:
        """Return whether this is a paragraph, list or quote, and so not a candidate container."""
        return self.tag in _PARAGRAPH_TAGS or self.tag in _GROUPING_TAGS


# A text block: (element, text, number of characters inside links).
_Block = tuple[_Element, str, int]


class _PageParser(HTMLParser):
    """Parses a page into block-level elements (parents before children) and their text blocks."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("html", None)]
        self.blocks: list[_Block] = []
        self._open = [("", self.elements[0])]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        # Browsers treat a marked section as a comment, but some HTMLParser versions reject it.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in _VOID_TAGS:
            return
        while tag in _BLOCK_TAGS and (open_tag := self._open[-1][1].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(open_tag)

        element, attrs = self._open[-1][1], dict(attrs)
        is_hidden = _is_hidden(tag, attrs)
        is_boilerplate = _is_boilerplate(tag, attrs) and not self._open_tags["pre"]
        if tag in _BLOCK_TAGS or is_hidden or is_boilerplate:
            is_hidden |= element.is_unseen or tag not in _BLOCK_TAGS
            element.parts += not is_hidden
            element = _Element(
                tag, element, attrs.get("class"), is_hidden, is_boilerplate
            )
            element.is_declared = element.parent.is_declared or tag in (
                "article",
                "main",
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        while self._open_tags[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._in_link &= closed_tag != "a"
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1][1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def _end_block(self):
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1][1]
            element.parts += 1
            self.blocks.append((element, text, min(self._link_chars, len(text))))
            if element.tag in _HEADING_TAGS - {
                "h1"
            } and _COMMENTS_HEADING_PATTERN.fullmatch(text):
                element.opens_comments = True
                element.parent.is_furniture |= element.parent.parts == 1
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_hidden(tag: str, attrs: dict) -> bool:
    if tag in _NON_TEXT_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"] or ""))


def _is_boilerplate(tag: str, attrs: dict) -> bool:
    if tag in _BOILERPLATE_TAGS or not attrs or tag in ("html", "body", "main"):
        return tag in _BOILERPLATE_TAGS
    # Ignore a heading's id: it repeats the heading text and says nothing about its role.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    return any(
        token.lower() in _BOILERPLATE_KEYWORDS
        for key in keys
        for name in (attrs.get(key) or "").split()
        if not name.startswith(_STATE_PREFIXES) and name not in _STATE_NAMES
        for token in _NAME_TOKEN_PATTERN.findall(name)
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_page_text(_PageParser(html)) for html in pages.to_pylist()],
        pa.string(),
    )


def _extract_page_text(page: _PageParser) -> str:
    blocks = _remove_boilerplate(page)
    _count_text_and_link_chars(page, blocks)
    for element, text, _ in blocks:
        _propagate_score(element, text)
    top_candidate = max(page.elements, key=_Element.score)
    if not (score_threshold := _SIBLING_SCORE_RATIO * top_candidate.score()):
        return ""

    top_candidate = _expand_to_article(top_candidate)
    top_candidate.is_kept = True
    for element in page.elements[1:]:
        if element.parent.is_kept:
            # The only text left inside boilerplate is the article title, which may be a link.
            is_text = element.tag in _PARAGRAPH_TAGS or element.is_furniture
            element.is_kept = is_text or element.link_density() < 0.75
        elif element.parent is top_candidate.parent and element is not top_candidate:
            element.is_kept = _is_content_sibling(
                element, top_candidate, score_threshold
            )
    return "\n\n".join(text for element, text, _ in blocks if element.is_kept)


def _remove_boilerplate(page: _PageParser) -> list[_Block]:
    """Return the text blocks that are not boilerplate.

    An element that wraps the title and most of the text is treated as a layout wrapper rather than
    boilerplate, regardless of its tag or attributes.
    """
    _mark_comments(page)
    _count_text_and_link_chars(page, page.blocks)
    root = page.elements[0]
    wrapper_threshold = max((root.chars - root.link_chars) / 2, _MIN_WRAPPED_CHARS)
    for element in reversed(page.elements[1:]):
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")
    for element in page.elements[1:]:
        is_layout_wrapper = (
            element.has_title and element.chars - element.link_chars > wrapper_threshold
        )
        element.is_furniture &= not is_layout_wrapper
        element.is_furniture |= element.parent.is_furniture and not _is_article_title(
            element
        )
    return [block for block in page.blocks if not block[0].is_furniture]


def _mark_comments(page: _PageParser) -> None:
    """Mark each element's last section as boilerplate if it starts with a comments heading."""
    sections_by_parent: dict[_Element, list[_Element]] = {}
    for element in page.elements[1:]:
        section = sections_by_parent.get(element.parent)
        if element.opens_comments:
            sections_by_parent.setdefault(element.parent, []).append(element)
        elif section and element.tag in _HEADING_TAGS and element.tag <= section[0].tag:
            del sections_by_parent[element.parent]
        elif section:
            section.append(element)
    for element in chain.from_iterable(sections_by_parent.values()):
        element.is_furniture = True


def _is_article_title(element: _Element) -> bool:
    """Return whether this is the title in an article header, which is otherwise boilerplate."""
    header = element.parent
    grandparent = element.parent.parent
    is_header_title = (
        element.tag == "h1" and "header" in f"{header.tag} {header.classes}"
    )
    return (
        is_header_title
        and grandparent.tag == "article"
        and not grandparent.is_furniture
    )


def _count_text_and_link_chars(page: _PageParser, blocks: list[_Block]) -> None:
    """Recompute each element's text and link character counts from the blocks in its subtree."""
    for element in page.elements:
        element.chars = element.link_chars = 0
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _propagate_score(element: _Element, text: str) -> None:
    comma_count = text.count(",") + text.count("，")
    score = (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        + comma_count
        + min(len(text) / 100, 3)
    )
    is_paragraph = element.tag == "div" and element.parts == 1
    ancestors = islice(_iter_self_and_ancestors(element), is_paragraph, _MAX_DEPTH)
    containers = (ancestor for ancestor in ancestors if not ancestor.is_prose())
    for weight, container in zip(_ANCESTOR_WEIGHTS, containers):
        container.points += score * weight


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent


def _expand_to_article(candidate: _Element) -> _Element:
    """Return the nearest enclosing article, or else the outermost wrapper with the same text."""
    articles = [
        ancestor
        for ancestor in _iter_self_and_ancestors(candidate)
        if ancestor.tag == "article"
    ]
    wrappers = [
        ancestor
        for ancestor in _iter_self_and_ancestors(candidate)
        if ancestor.chars == candidate.chars
    ]
    return articles[0] if articles else wrappers[-1]


def _is_content_sibling(
    sibling: _Element, top_candidate: _Element, score_threshold: float
) -> bool:
    """Return whether a sibling matches the top candidate's markup, scores well or is prose."""
    if top_candidate.tag in ("article", "main"):
        return sibling.tag == "h1" or (
            sibling.tag == top_candidate.tag and sibling.score() >= score_threshold
        )
    if sibling.is_prose():
        is_eligible = (
            sibling.tag in _HEADING_TAGS or sibling.chars >= _FULL_PARAGRAPH_CHARS
        )
    else:
        has_same_markup = (sibling.tag, sibling.classes) == (
            top_candidate.tag,
            top_candidate.classes,
        )
        is_eligible = has_same_markup and (
            top_candidate.tag == "section" or bool(top_candidate.classes)
        )
    return sibling.score() >= score_threshold or (
        is_eligible and sibling.link_density() < 0.25
    )
