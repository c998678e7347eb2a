"""Extract the main text of web pages using composite text density.

Each element's density is its characters per tag, with a penalty for link text. The element with
the largest sum of child densities is the article's content root. The minimum density on the path
from that root to the body is the threshold for including other elements (Sun et al., "DOM Based
Content Extraction via Text Density", 2011). Elements marked as boilerplate, such as navigation or
adverts, count as links and are always excluded from the output.

Pages are independent, so extraction is a single pass over Arrow batches without a shuffle. All
steps are iterative, so deeply nested HTML cannot hit the recursion limit.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.text import to_utf8_bytes

# Standard HTML elements, grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "script style title template noscript svg iframe object canvas audio video".split()
)
_BOILERPLATE_TAGS = set("nav aside footer menu dialog button select textarea".split())
_FORMATTING_TAGS = set("b big code em font i nobr s small strike strong tt u".split())
_SUBHEADING_TAGS = set("h2 h3 h4 h5 h6".split())
_HEADING_TAGS = _SUBHEADING_TAGS | {"h1"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_CONTAINER_TAGS = set(
    "body main article section div td th center details fieldset form".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set("nav aside header footer table tr caption address hr".split())
)
_LINE_BREAK_TAGS = _BLOCK_TAGS | {"br", "summary"}
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    masthead topbar banner footer contentinfo sidebar complementary widget related share social
    cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies
    """.split())
# Words after these qualifiers describe a trait or topic of the element, as in "has-sidebar".
_QUALIFIERS = set("has with without no category tag".split())
# Keywords that identify an article, used to distinguish its header from the page header.
_ARTICLE_KEYWORDS = set("article entry post story".split())
# Comment section headings, such as "8 responses" or "Comments (3)".
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|reply|replies)|leave a (reply|comment)",
    re.IGNORECASE,
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
# Character references too long for any code point. Python rejects integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False)
class _Node:
    """A DOM element or text node, with statistics aggregated over its subtree."""

    tag: str
    parent: _Node | None
    kind: str = ""
    in_link: bool = False
    in_landmark: bool = False
    in_story: bool = False
    in_code: bool = False
    # The nearest enclosing article element, which may be the node itself.
    article: _Node | None = None
    unseen: bool = False
    # Boilerplate detected by tag, or only by keyword. Keywords can also match a full-page wrapper.
    chrome: bool = False
    named_chrome: bool = False
    has_headline: bool = False
    has_main: bool = False
    # Number of text characters on the page before this element.
    offset: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    selected: bool = False

    def ancestors(self) -> Iterator[_Node]:
        node = self
        while node := node.parent:
            yield node


def extract_main_text(html: Column | str) -> Column:
    """Extract the article's text blocks in page order, one per line, with whitespace collapsed.

    Character references are decoded. Returns an empty string if the page is null or has no
    article. Unclosed tags are closed as in a browser, and truncated tags are dropped.
    """

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        decoded = (page.as_py().decode(errors="replace") for page in pages)
        return pa.array(map(extract, decoded), pa.string())

    return extract_batch(to_utf8_bytes(html))


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding each page's main text."""
    return pages_df.withColumn("text", extract_main_text("html")).drop("html")


def extract(html: str) -> str:
    page = _Page(html)
    _compute_densities(page.nodes)
    _mark_main_content(page.nodes)
    _add_headline(page.nodes)
    lines = (
        "".join(text for node, text in fragments if node.selected)
        for fragments in page.lines
    )
    return "\n".join(
        filter(None, (_WHITESPACE_PATTERN.sub(" ", line).strip(" ") for line in lines))
    )


class _Page(HTMLParser):
    """HTML parser that collects nodes in pre-order and groups text fragments by line."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body", None)]
        self.lines: list[list[tuple[_Node, str]]] = [[]]
        self._open = [self.nodes[0]]
        self._offset = 0
        # Each tag's positions in the stack of open elements.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", html))
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end({"p"}, _NON_TEXT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        self._break_line(tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self.nodes.append(_create_element(tag, self._open[-1], dict(attrs)))
            self.nodes[-1].offset = self._offset
            self._depths[tag].append(len(self._open))
            self._open.append(self.nodes[-1])

    def handle_endtag(self, tag: str) -> None:
        is_misnested = tag in _FORMATTING_TAGS and self._open[-1].tag != tag
        self._end({tag}, _BLOCK_TAGS if is_misnested else set())
        self._break_line(tag)

    def handle_data(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.unseen:
            text_node = _Node(
                "",
                parent,
                "",
                parent.in_link,
                parent.in_landmark,
                chars=len(text.strip()),
            )
            text_node.article = parent.article
            self.nodes.append(text_node)
            self.lines[-1].append((text_node, text))
            if parent.tag in _SUBHEADING_TAGS and _COMMENTS_HEADING_PATTERN.fullmatch(
                text.strip()
            ):
                container = parent.parent
                container.named_chrome |= (
                    container.tag in ("div", "section")
                    and container.offset == self._offset > 0
                )
            self._offset += text_node.chars

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown types."""
        return self.parse_bogus_comment(start)

    def _break_line(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS and self.lines[-1] and not self._open[-1].unseen:
            self.lines.append([])

    def _end(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost of ``tags`` and its descendants, unless one is an open boundary tag."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _create_element(tag: str, parent: _Node, attrs: dict[str, str | None]) -> _Node:
    is_main = tag == "main" or attrs.get("role") == "main"
    node = _Node(
        tag, parent, attrs.get("class") or "", parent.in_link or "href" in attrs
    )
    node.in_landmark = parent.in_landmark or is_main or tag == "article"
    node.unseen = parent.unseen or tag in _NON_TEXT_TAGS
    node.has_headline, node.has_main = tag == "h1", is_main
    node.in_code = parent.in_code or tag in ("pre", "code")
    node.article = node if tag == "article" else parent.article
    keywords = {tag}
    # Avoid false positives: heading ids repeat the heading text, and code comments are content.
    if attrs and tag not in _HEADING_TAGS and not parent.in_code:
        keywords.update(_iter_attribute_words(attrs))
    node.in_story = (
        parent.in_story
        or node.in_landmark
        or not keywords.isdisjoint(_ARTICLE_KEYWORDS)
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    node.chrome = is_hidden or tag in _BOILERPLATE_TAGS or attrs.get("role") == "search"
    is_page_header = "header" in keywords and not node.in_story
    node.named_chrome = (
        is_page_header
        or tag == "form"
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return node


def _iter_attribute_words(attrs: dict[str, str | None]) -> Iterator[str]:
    """Yield words from class, id, role and aria-label. Multi-word labels are skipped as titles."""
    names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role")).split()
    if len(label_words := (attrs.get("aria-label") or "").split()) == 1:
        names += label_words
    for name in names:
        words = map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(name))
        yield from takewhile(lambda word: word not in _QUALIFIERS, words)


def _compute_densities(nodes: list[_Node]) -> None:
    body = nodes[0]
    page_chars = sum(node.chars for node in nodes)
    for node in reversed(nodes[1:]):
        wraps_page = node.has_main or (
            node.has_headline and 2 * node.chars > page_chars
        )
        wraps_page |= (
            node.tag == "form" and node.chars == page_chars and node.link_chars > 0
        )
        node.chrome |= node.named_chrome and (node.tag == "header" or not wraps_page)
        is_link = node.in_link or node.chrome
        if is_link:
            node.link_chars, node.link_tags = node.chars, node.tags
        parent = node.parent
        is_tag = bool(node.tag) and node.tag not in _NON_TEXT_TAGS
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + is_tag
        parent.link_tags += node.link_tags + (is_tag and is_link)
        parent.has_headline |= node.has_headline and not node.chrome
        parent.has_main |= node.has_main

    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            node.density = _composite_density(node, page_link_ratio)
        if node.parent:
            node.chrome |= node.parent.chrome
            node.parent.density_sum += 0 if node.chrome else node.density


def _composite_density(node: _Node, page_link_ratio: float) -> float:
    chars = node.chars
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    log_base = math.log(
        chars / non_link_chars * node.link_chars + page_link_ratio * chars + math.e
    )
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    # Clamp the log base: on pages with few links it approaches 1, which would rank short texts highest.
    return chars / tags * math.log(inverse_link_ratio, max(log_base, 2))


def _mark_main_content(nodes: list[_Node]) -> None:
    """Select the subtree with the largest density sum and its continuations on the path to the body."""
    candidates = [
        node for node in nodes if not node.chrome and node.chars > node.link_chars
    ]
    if not candidates:
        return
    landmark_nodes = [node for node in candidates if node.in_landmark]
    landmark_chars = sum(node.chars for node in landmark_nodes if not node.tag)
    has_enough_landmark_text = (
        5 * landmark_chars >= nodes[0].chars - nodes[0].link_chars
    )
    if has_enough_landmark_text or any(node.has_headline for node in landmark_nodes):
        candidates = landmark_nodes
    # If an article has its own headline and prose, treat other articles as teasers or comments.
    with_headline, with_prose = (
        {x.article for x in candidates if x.tag == tag} for tag in ("h1", "p")
    )
    if main_articles := (with_headline & with_prose) - {None}:
        candidates = [node for node in candidates if node.article in main_articles]
    content_root = max(candidates, key=lambda node: node.density_sum)
    while content_root.tag not in _CONTAINER_TAGS:
        content_root = content_root.parent

    path_child_by_parent = {}
    threshold = content_root.density
    article = None
    current = content_root
    while current.parent:
        article = article or (current if current.tag == "article" else None)
        path_child_by_parent[current.parent] = None if article else current
        current = current.parent
        threshold = min(threshold, current.density)

    (article or content_root).selected = True
    for node in nodes[1:]:
        if node.selected or node.chrome or (main_articles and node.tag == "article"):
            continue
        is_dense = node.density >= threshold
        if node.parent.selected:
            is_link_list = node.link_tags > 1 and 4 * node.link_chars > 3 * node.chars
            node.selected = is_dense or not (
                is_link_list and node.tag in ("ul", "ol", "div", "section")
            )
        elif (sibling := path_child_by_parent.get(node.parent)) and sibling is not node:
            node.selected = node.tag == "h1" or (
                is_dense and _is_article_continuation(node, sibling)
            )


def _add_headline(nodes: list[_Node]) -> None:
    """If the article has no leading heading, select the preceding ``h1`` in the same container."""
    first_text_node = next(
        (node for node in nodes if node.selected and node.chars and not node.tag), None
    )
    ancestors = (
        set(first_text_node.ancestors()) - {nodes[0]} if first_text_node else set()
    )
    if not ancestors or any(node.tag in _HEADING_TAGS for node in ancestors):
        return
    preceding_nodes = reversed(nodes[: nodes.index(first_text_node)])
    headline = next((node for node in preceding_nodes if node.tag == "h1"), None)
    if headline is None or headline.chrome or headline.chars == headline.link_chars:
        return
    if not ancestors.isdisjoint(headline.ancestors()):
        headline_nodes = {headline}
        for node in nodes:
            if node.parent in headline_nodes and not node.chrome:
                headline_nodes.add(node)
                node.selected = True


def _is_article_continuation(node: _Node, sibling: _Node) -> bool:
    """Check if ``node`` is prose next to an article section, or a section of the same tag and class."""
    same_tag_and_class = (node.tag, node.kind) == (sibling.tag, sibling.kind)
    is_article_section = same_tag_and_class and (
        node.tag == "section" or bool(node.kind)
    )
    return is_article_section or (
        node.tag in _PROSE_TAGS and node.parent.parent is not None
    )
