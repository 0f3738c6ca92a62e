"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Parser events split a page into lines, one per block of text, so minified pages need no special handling.
Each line is scored by its ratio of non-link characters to tags. The ratios are Gaussian-smoothed and split
into two clusters. The element that directly contains the most upper-cluster text is the main region, and
other passages in that cluster become additional regions. Extracting whole regions preserves headings and
one-word paragraphs, whose own ratios are low.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.llm.arrays import lengths_to_offsets, sanitize_text

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("p li dt dd pre blockquote".split())
_CONTAINER_TAGS = frozenset("html body main article section div center td".split())
_BOILERPLATE_TAGS = frozenset("head nav menu aside footer form dialog".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select textarea".split()
)
_OTHER_BLOCK_TAGS = "header hgroup address ul ol dl table caption thead tbody tfoot tr th figure figcaption details summary"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset([*_OTHER_BLOCK_TAGS.split(), "fieldset", "br", "hr"])
)
_HEAD_TAGS = frozenset("base link meta title script style noscript template".split())
# Open elements that each start tag implicitly closes, because their end tags are optional.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar toolbar breadcrumb breadcrumbs pagination pager search
    masthead banner topbar footer contentinfo copyright sidebar aside complementary widget related recommended
    notice alert dialog modal popup cookie cookies consent gdpr newsletter subscribe signup login share sharing social
    ad ads advert adverts advertisement advertising promo sponsor sponsored
    comment comments reply replies respond discussion""".split()
)
# A class with one of these words describes an element's state or topic ("has-sidebar"), not its role.
_QUALIFIERS = frozenset("has with no without tag category".split())
_WORD_BREAK = re.compile(r"\d?(?:[\W_]+|$)|(?<=[a-z]{2})(?=[A-Z][a-z]{2})")

# Score multiplier for text following the headline, and the text fraction below which <article> elements count as teasers.
_HEADLINE_WEIGHT = 3
_MIN_ARTICLE_RATIO = 0.25
_LINK_DENSITY_THRESHOLD = 0.5


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: "_Element | None"
    first: int
    stop: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_main: bool = False

    @property
    def size(self) -> int:
        return self.stop - self.first

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class _Line:
    text: str
    plain_chars: int
    tags: int
    block: _Element

    @property
    def is_link(self) -> bool:
        return self.plain_chars < _LINK_DENSITY_THRESHOLD * len(self.text)


def _label_words(label: str) -> set[str]:
    tokenized_names = (
        [word.lower() for word in _WORD_BREAK.split(name)] for name in label.split()
    )
    return {
        word
        for words in tokenized_names
        if _QUALIFIERS.isdisjoint(words)
        for word in words
    }


class _LineReader(HTMLParser):
    """HTML parser that splits a page into lines, using a stack of open elements instead of recursion."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("html", "", None, 0)]
        self._open, self._blocks, self._depths = (
            [*self.elements],
            [*self.elements],
            Counter(),
        )
        self._muted_by: _Element | None = None
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def read(self, html: str) -> "_LineReader":
        # Parse marked sections as comments, because some parser versions reject them.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!"))
        self.close()
        while self._open:
            self._pop()
        return self

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(
                    text,
                    max(len(text) - self._link_chars, 0),
                    self._tags,
                    self._blocks[-1],
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop().stop = len(self.lines)
        if element is self._muted_by:
            self._muted_by = None
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1].tag == "head" and tag not in _HEAD_TAGS:
            self._pop()
        is_block = tag in _BLOCK_TAGS and (
            not self._muted_by or self._muted_by.tag in _BLOCK_TAGS
        )
        if is_block:
            self._end_line()
            while tag != "br" and (
                self._blocks[-1].tag == "p"
                or self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        self._tags += 1
        if tag in _VOID_TAGS or tag == "html":
            return

        attr_map, parent = dict(attrs), self._blocks[-1]
        label = " ".join(filter(None, map(attr_map.get, ("class", "id", "role"))))
        element = _Element(tag, attr_map.get("class") or "", parent, len(self.lines))
        element.in_article = parent.in_article or tag == "article"
        element.in_main = (
            parent.in_main or tag == "main" or attr_map.get("role") == "main"
        )
        # Skip misleading labels: a heading's id repeats its text, and classes inside code are for syntax highlighting.
        use_label = tag not in ("body", "main", *_HEADING_TAGS) and not (
            self._depths["pre"] or self._depths["code"]
        )
        words = _label_words(label) if label and use_label else set()
        is_page_header = (tag == "header" or "header" in words) and not (
            element.in_article or element.in_main
        )
        element.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        style = (attr_map.get("style") or "").replace(" ", "").lower()
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attr_map
            or "display:none" in style
            or "visibility:hidden" in style
        )
        self._open.append(element)
        self._depths[tag] += 1
        if is_block:
            self._blocks.append(element)
            self.elements.append(element)
        if not self._muted_by and (is_hidden or element.is_furniture and not is_block):
            self._muted_by = element

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._depths[tag] > 0 and (
            tag in _BLOCK_TAGS or self._muted_by or self._is_open_in_block(tag)
        ):
            while self._pop().tag != tag:
                pass
        elif tag in ("p", "br") and not self._muted_by:
            self._end_line()

    def _is_open_in_block(self, tag: str) -> bool:
        """Return whether ``tag`` is open inside the current block.

        An inline end tag that would cross the start of a block is ignored, and the block stays open.
        """
        inline_elements = takewhile(
            lambda element: element is not self._blocks[-1], reversed(self._open)
        )
        return any(element.tag == tag for element in inline_elements)

    def handle_data(self, data: str) -> None:
        if not self._muted_by:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0


def _find_layout_wrappers(page: _LineReader, chars: np.ndarray) -> set[_Element]:
    """Find the elements that wrap the content regardless of their tag or label, such as a page-wide form.

    A wrapper contains ``<main>``, an article's headline, or any headline together with most of the text.
    """

    def with_ancestors(elements: Iterator[_Element]) -> set[_Element]:
        visited: set[_Element] = set()
        for element in elements:
            visited.update(
                list(
                    takewhile(
                        lambda ancestor: ancestor not in visited, element.lineage()
                    )
                )
            )
        return visited

    offsets = lengths_to_offsets(chars)
    headline_ancestors = with_ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    candidates = [
        element
        for element in headline_ancestors
        if element.tag != "header" and element.size > 2
    ]
    large_wrappers = {
        element
        for element in candidates
        if offsets[element.stop] - offsets[element.first] > offsets[-1] / 2
    }
    return large_wrappers | with_ancestors(
        e for e in page.elements if e.tag == "main" or e.tag == "h1" and e.in_article
    )


def _candidate_line_mask(page: _LineReader) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to the page's article or main element if it has one."""
    chars = np.array([line.plain_chars for line in page.lines])
    wrappers = _find_layout_wrappers(page, chars)
    for element in page.elements[1:]:
        is_comment = element.tag == "article" and element.parent.in_article
        is_boilerplate = (
            element.is_furniture or is_comment
        ) and element not in wrappers
        element.is_furniture = is_boilerplate or element.parent.is_furniture
    eligible = np.array([not line.block.is_furniture for line in page.lines])
    if (in_main := eligible & [line.block.in_main for line in page.lines]).any():
        eligible = in_main
    in_article = eligible & [line.block.in_article for line in page.lines]
    has_headline = any(element.tag == "h1" for element in wrappers)
    return (
        in_article
        if has_headline or chars @ in_article >= _MIN_ARTICLE_RATIO * (chars @ eligible)
        else eligible
    )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a normalized Gaussian kernel, zero-padding at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Split the values into two clusters with minimal within-cluster variance and return a mask of the upper one."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * (len(values) - lower_counts)
    )
    return values >= sorted_values[separation.argmax() + 1]


def _find_nearest_containers(
    page: _LineReader, predicate: Callable[[_Element], bool]
) -> list[_Element]:
    """Return each line's innermost enclosing container that satisfies ``predicate``."""
    nearest = {page.elements[0]: page.elements[0]}
    for element in page.elements[1:]:
        nearest[element] = (
            element
            if element.tag in _CONTAINER_TAGS and predicate(element)
            else nearest[element.parent]
        )
    return [nearest[line.block] for line in page.lines]


def _sum_by_key(keys: Sequence[Hashable], weights: np.ndarray) -> Counter:
    totals: Counter = Counter()
    for key, weight in zip(keys, weights.tolist()):
        totals[key] += weight
    return totals


def _container_signature(container: _Element) -> Hashable:
    """Return a key that groups fragments of the same text, such as matching sibling sections or paragraph wrappers."""
    is_fragment = container.tag == "section" or container.classes or container.size == 1
    return (
        (container.parent, container.tag, container.classes)
        if is_fragment
        else container
    )


def _find_main_region(
    page: _LineReader,
    dense_chars: np.ndarray,
    owners: list[_Element],
    wrappers: list[_Element],
    headline_idx: int,
) -> tuple[_Element, int, int]:
    """Return the highest-scoring region's container, start line (inclusive) and stop line (exclusive)."""
    chars_by_owner = _sum_by_key(owners, dense_chars)
    lead_owners = [
        owners[headline_idx + 1 + offset]
        for offset in np.flatnonzero(dense_chars[headline_idx + 1 :])[:1]
    ]
    best_owner = max(
        chars_by_owner,
        key=lambda owner: chars_by_owner[owner]
        * (_HEADLINE_WEIGHT if owner in lead_owners else 1),
    )

    signatures = [_container_signature(wrapper) for wrapper in wrappers]
    [(main_signature, _)] = _sum_by_key(
        signatures, dense_chars * [owner is best_owner for owner in owners]
    ).most_common(1)
    container = wrappers[signatures.index(main_signature)]
    if container.in_article:
        article = next(
            element for element in container.lineage() if element.tag == "article"
        )
        return article, article.first, article.stop

    is_main = np.array([signature == main_signature for signature in signatures])
    if container.tag in ("html", "body"):
        # The content has no dedicated container, so use the span of dense lines and the adjacent prose.
        is_main &= dense_chars > 0
    first, last = np.flatnonzero(is_main)[[0, -1]]
    is_fragment = container.size == 1 or container.tag == "section"

    def extends_region(idx: int) -> bool:
        """Return whether a line is prose that belongs to the region.

        Prose next to the container counts if the container is only a fragment of the text, or if it follows the headline.
        """
        tag = page.lines[idx].block.tag
        wrapper = wrappers[idx]
        is_adjacent = wrapper is container.parent and (
            is_fragment or tag in _HEADING_TAGS or headline_idx < idx < first
        )
        return tag in _PROSE_TAGS and (wrapper is container or is_adjacent)

    while last + 1 < len(page.lines) and extends_region(last + 1):
        last += 1
    while not is_main[last] and page.lines[last].block.tag in _HEADING_TAGS:
        last -= 1
    while first and (extends_region(first - 1) or first - 1 == headline_idx):
        first -= 1
    return container, first, last + 1


def _find_enclosing_element(container: _Element) -> _Element | None:
    """Return the nearest ancestor with more lines than ``container``, so sibling checks ignore redundant wrappers."""
    return next(
        (element for element in container.lineage() if element.size > container.size),
        None,
    )


def _content_line_mask(
    page: _LineReader, dense_chars: np.ndarray, is_raw_dense: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in content regions. ``is_raw_dense`` marks lines that are dense without smoothing."""
    owners = _find_nearest_containers(page, lambda element: element.size > 1)
    wrappers = _find_nearest_containers(
        page, lambda element: element.tag != "td" or element.size > 1
    )
    headline_idx = next(
        (e.first for e in page.elements if e.tag == "h1" and not e.is_furniture),
        len(page.lines),
    )
    main_container, first, stop = _find_main_region(
        page, dense_chars, owners, wrappers, headline_idx
    )
    is_content = np.zeros(len(page.lines), bool)
    is_dense = dense_chars > 0
    is_content[first:stop] = True
    if not ((is_dense | is_raw_dense) & ~is_content).any():
        return is_content

    tags = [line.block.tag for line in page.lines]
    main_parent = _find_enclosing_element(main_container)
    start = headline_idx if headline_idx < stop else 0
    # If each paragraph has its own <div>, distinguish paragraphs from other bare lines by class; otherwise use length.
    min_chars = (
        dense_chars[is_content & is_dense].mean() / 2
        if main_container.size > 1 and is_dense[is_content].any()
        else np.inf
    )
    is_long = np.array([line.plain_chars for line in page.lines]) >= min_chars
    # Recover a sibling's only paragraph, whose score is lowered by smoothing when it sits between ads or links.
    for idx in np.flatnonzero(is_raw_dense & is_long & ~is_dense):
        is_dense[idx] = main_parent in (
            _find_enclosing_element(wrappers[idx]),
            wrappers[idx],
        )

    def is_comment_or_teaser(idx: int) -> bool:
        """Return whether a line is in a separate, non-sibling container that starts with a link or a short bare label."""
        owner = owners[idx]
        line = page.lines[owner.first]
        is_label = line.block.tag in _CONTAINER_TAGS and not (
            is_raw_dense[owner.first] or line.block.is_furniture
        )
        is_outside_main = owner.stop <= first or owner.first >= stop
        return (
            is_outside_main
            and (is_label or line.is_link)
            and _find_enclosing_element(owner) is not main_parent
        )

    def is_body_text(indices: list[int]) -> bool:
        """Return whether a passage's dense lines are body text. A single line must be a paragraph after the headline."""
        has_paragraph = any(tags[idx] in _PROSE_TAGS or is_long[idx] for idx in indices)
        is_continuation = (
            has_paragraph
            and indices[-1] >= start
            and not wrappers[indices[-1]].in_article
        )
        return (
            is_continuation or is_raw_dense[indices].sum() > 1
        ) and not is_comment_or_teaser(indices[-1])

    passages = [
        _container_signature(wrapper) if wrapper.size == 1 else wrapper
        for wrapper in wrappers
    ]
    dense_lines = defaultdict(list)
    for idx in np.flatnonzero(is_dense & ~is_content):
        if tags[idx] not in _HEADING_TAGS:
            dense_lines[passages[idx]].append(idx)
    body_passages = {
        passage for passage, indices in dense_lines.items() if is_body_text(indices)
    }
    for passage, group in groupby(range(len(tags)), passages.__getitem__):
        if passage in body_passages and is_dense[indices := list(group)].any():
            is_outside_main = (
                wrappers[indices[0]].stop <= first or wrappers[indices[0]].first >= stop
            )
            is_content[indices] |= is_dense[indices] | [
                is_outside_main or tags[idx] in _PROSE_TAGS for idx in indices
            ]

    # Fill the gaps between the headline and the regions with lead paragraphs, quotations and headings.
    min_idx, max_idx = np.flatnonzero(is_content)[[0, -1]]
    for idx in reversed(range(max_idx)):
        fills_gap = (
            is_dense[idx]
            and is_raw_dense[idx]
            or idx > min_idx
            and tags[idx] in _PROSE_TAGS
        )
        if tags[idx] in _HEADING_TAGS:
            is_content[idx] |= is_content[idx + 1] and (
                idx >= min(min_idx, headline_idx) or idx + 1 == min_idx < first
            )
        elif (
            idx > min(min_idx, headline_idx)
            and fills_gap
            and not is_comment_or_teaser(idx)
        ):
            is_content[idx] = True
    return is_content


def _is_link_list(lines: Sequence[_Line], idx: int) -> bool:
    """Return whether a line is mostly link text. Paragraphs and headings count only if an adjacent line is too."""
    link_flags = [line.is_link for line in lines[max(idx - 1, 0) : idx + 2]]
    return link_flags[min(idx, 1)] and (
        lines[idx].block.tag not in _PROSE_TAGS or sum(link_flags) > 1
    )


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page. See ``extract_main_text``."""
    page = _LineReader().read(html)
    if not page.lines:
        return ""
    eligible = _candidate_line_mask(page)
    plain_chars = eligible * np.array([line.plain_chars for line in page.lines])
    if not plain_chars.any():
        return ""
    ratios = plain_chars / np.maximum([line.tags for line in page.lines], 1)
    # Use a log scale so that one huge paragraph does not push the ordinary ones into the lower cluster.
    scores = gaussian_smooth(np.log1p(ratios), sigma) * (plain_chars > 0)
    is_dense = upper_cluster_mask(scores)
    is_content = _content_line_mask(
        page, plain_chars * is_dense, np.log1p(ratios) >= scores[is_dense].min()
    )
    lines = [page.lines[idx] for idx in np.flatnonzero(is_content & eligible)]
    return "\n".join(
        line.text for idx, line in enumerate(lines) if not _is_link_list(lines, idx)
    )


def extract_main_text(html: ColumnOrName, sigma: float = 1.0) -> Column:
    """Extract a page's article text, removing menus, headers, footers, sidebars, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order; ``<br>`` ends a block. ``sigma`` is the smoothing width in lines. The whole page
    is parsed, regardless of length, depth or malformed nesting. Null pages, empty pages and pages without
    an article return an empty string. Lines with equal ratios fall into the same cluster. Rows are processed
    independently, so duplicate rows and other columns have no effect and no shuffle is needed.
    """

    @F.arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page.as_py(), sigma) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract_articles(sanitize_text(html))
