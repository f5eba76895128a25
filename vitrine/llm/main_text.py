"""Extract the main text of web pages using line-block text density.

Stripping the markup yields one line per text block, with empty lines where containers open and
close. An article appears as a region with a high character count over a sliding window of lines:
it starts where the count rises sharply and ends where it drops. Lines are derived from tags rather
than source newlines, so minified pages give the same result.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vitrine.llm.batches import as_objects, map_texts

# Tags that end a line. Containers also emit an empty line.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address blockquote br caption dd details dl dt figcaption figure hr li ol p pre summary table"
    " td th tr ul".split()
)
CONTAINERS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
ENDED_BY_SIBLING = frozenset("dd dt li td th tr".split())
# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sharing"
    " sidebar social sponsor sponsored subscribe toolbar".split()
)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text><?[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifiers such as 'has-sidebar' or 'tag-cookies' describe the article wrapper, not boilerplate.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for line-block text extraction.

    A block of `window` lines is dense if its character count reaches a quarter of the page's peak,
    clamped between `min_surge` and `max_surge`. If the peak is lower, it becomes the threshold.
    If article markup covers at least `min_marked_share` of the text, other lines count as empty.
    A leading or trailing region is dropped only if it is under `min_region_share` of the largest
    and is separated by boilerplate, an `article` tag or a menu of at least `min_menu_links` links.
    """

    window: int = 3
    min_surge: int = 120
    max_surge: int = 400
    min_marked_share: float = 0.15
    min_region_share: float = 0.3
    min_menu_links: int = 3


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from each row's full `html`.

    Blocks keep their order and are joined by a single newline. Within a block, HTML entities are
    decoded and whitespace is collapsed. Null, empty and boilerplate-only pages yield an empty
    string. Malformed HTML is parsed on a best-effort basis.
    """
    return pages.withColumn("text", main_text("html", config))


def main_text(
    html_col: Column | str, config: LineBlockConfig = LineBlockConfig()
) -> Column:
    """Return the main text of an HTML column. See `extract_main_text`."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract(page, config) for page in as_objects(pages)], pa.string()
        )

    return map_texts(extract_batch, html_col, "string")


class _Line(NamedTuple):
    text: str = ""
    weight: int = 0
    is_marked: bool = False
    menu_links: int = 0
    follows_border: bool = False


class _Element(NamedTuple):
    name: str
    is_furniture: bool = False
    is_marked: bool = False
    is_link: bool = False
    block: str = ""


def _extract(page: str, config: LineBlockConfig) -> str:
    lines = _MarkupStripper(config.window).strip(page)
    article_weights = [line.weight * line.is_marked for line in lines]
    weights = [line.weight for line in lines]
    if sum(article_weights) >= config.min_marked_share * sum(weights):
        weights = article_weights
    regions = list(_find_dense_regions(weights, config))
    region_weights = [sum(weights[region]) for region in regions]
    min_weight = config.min_region_share * max(region_weights, default=0)
    major_indices = [
        index for index, weight in enumerate(region_weights) if weight >= min_weight
    ]
    if not major_indices:
        return ""
    first, last = major_indices[0], major_indices[-1]
    while first and not _has_boundary_between(
        lines, *regions[first - 1 : first + 1], config
    ):
        first -= 1
    while last + 1 < len(regions) and not _has_boundary_between(
        lines, *regions[last : last + 2], config
    ):
        last += 1
    article_regions = regions[first : last + 1]
    return "\n".join(
        line.text for region in article_regions for line in lines[region] if line.text
    )


def _has_boundary_between(
    lines: list[_Line], prev_region: slice, next_region: slice, config: LineBlockConfig
) -> bool:
    """Tell whether a menu, declared furniture or an `article` tag stands between two regions."""
    num_links = sum(
        line.menu_links for line in lines[prev_region.stop : next_region.start]
    )
    has_boundary = any(
        line.follows_border for line in lines[prev_region.stop : next_region.start + 1]
    )
    return has_boundary or num_links >= config.min_menu_links


def _find_dense_regions(weights: list[int], config: LineBlockConfig) -> Iterator[slice]:
    """Yield the lines from the first to the last dense window in each run of non-empty windows.

    Both ends are extended over adjacent non-empty lines to keep short titles and final paragraphs.
    """
    window_sums = [sum(weights[i : i + config.window]) for i in range(len(weights))]
    peak = max(window_sums, default=0)
    threshold = min(max(peak // 4, config.min_surge), config.max_surge, peak)
    for has_text, window_starts in groupby(
        range(len(window_sums)), lambda i: window_sums[i] > 0
    ):
        if not has_text or not (
            dense_starts := [i for i in window_starts if window_sums[i] >= threshold]
        ):
            continue
        span = range(
            dense_starts[0], min(dense_starts[-1] + config.window, len(weights))
        )
        nonempty_indices = [i for i in span if weights[i]]
        start = nonempty_indices[0]
        end = nonempty_indices[-1] + 1
        while start and weights[start - 1]:
            start -= 1
        while end < len(weights) and weights[end]:
            end += 1
        yield slice(start, end)


class _MarkupStripper:
    """Turns one page into lines, leaving out its markup and declared furniture."""

    def __init__(self, window_size: int):
        self._window = window_size
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._plain_chars = 0
        self._links = 0
        self._follows_heading = False
        self._follows_border = False
        self._open = [_Element("")]
        self._open_names = Counter()

    def strip(self, page: str) -> list[_Line]:
        for token in MARKUP_PATTERN.finditer(page):
            text, tag, attributes = token.group("text", "name", "attributes")
            if text:
                self._add_text(text)
            elif tag and token["closes"]:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_furniture:
            self._pieces.append(_decode_entities(text))
            self._plain_chars += 0 if self._open[-1].is_link else len(text.strip())
        elif text.strip() and not self._plain_chars:
            self._follows_border = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS or tag in CONTAINERS:
            self._end_line()
            unclosed_tag = self._open[-1].block
            if (unclosed_tag == "p" and tag != "br") or (
                unclosed_tag == tag and tag in ENDED_BY_SIBLING
            ):
                self._close(unclosed_tag)
        if tag == "h1" and self._is_in_mistaken_wrapper():
            self._open = [
                element._replace(is_furniture=False) for element in self._open
            ]
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            element = self._describe(tag, dict(ATTRIBUTE_PATTERN.findall(attributes)))
            self._leave_gap(element)
            self._open.append(element)
            self._open_names[tag] += 1
            self._links += tag == "a" and element.is_link

    def _close(self, tag: str) -> None:
        if tag in BLOCKS or tag in CONTAINERS:
            self._end_line()
        while self._open_names[tag]:
            if self._open[-1].block == self._open[-1].name:
                self._end_line()
            element = self._open.pop()
            self._open_names[element.name] -= 1
            self._leave_gap(element)
            if element.name == tag:
                return

    def _is_in_mistaken_wrapper(self) -> bool:
        """Return whether an enclosing wrapper was misclassified as boilerplate.

        Some sites wrap the whole page in a form, or the article in a class such as 'nav-open'.
        """
        parent = self._open[-1]
        open_boilerplate_tags = {
            tag for tag in BOILERPLATE_TAGS if self._open_names[tag]
        }
        return parent.is_furniture and (
            open_boilerplate_tags == {"form"}
            or (parent.is_marked and not open_boilerplate_tags)
        )

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_main = tag == "main" or "main" in attributes.get("role", "")
        is_article_marker = (
            is_main
            or tag == "article"
            or "articlebody" in attributes.get("itemprop", "")
        )
        # Avoid false positives: heading IDs repeat the heading text, and classes in code blocks
        # are for syntax highlighting.
        skip_attribute_check = (
            tag in ("html", "body", *HEADINGS) or self._open_names["pre"] > 0
        )
        is_boilerplate = (
            parent.is_furniture
            or tag in BOILERPLATE_TAGS
            or (tag == "header" and not parent.is_marked)
            or (tag == "article" and self._open_names[tag] > 0)
            or (not skip_attribute_check and _has_boilerplate_attributes(attributes))
        )
        return _Element(
            tag,
            is_boilerplate and not is_main,
            parent.is_marked or is_article_marker,
            parent.is_link or (tag == "a" and "href" in attributes),
            tag if tag in BLOCKS or tag in CONTAINERS else parent.block,
        )

    def _leave_gap(self, element: _Element) -> None:
        """Emit empty lines for a container tag, except inside an article or after a heading."""
        if self._open[-1].is_marked or element.is_furniture:
            return
        self._follows_border |= element.name == "article"
        if element.is_marked:
            self._lines += [_Line()] * self._window
        elif element.name in CONTAINERS and not self._follows_heading:
            self._lines.append(_Line())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            weight = (
                len(text) if element.is_marked else min(self._plain_chars, len(text))
            )
            menu_links = self._links if 2 * self._plain_chars < len(text) else 0
            self._lines.append(
                _Line(text, weight, element.is_marked, menu_links, self._follows_border)
            )
            self._follows_heading, self._follows_border = (
                element.block in HEADINGS,
                False,
            )
        self._pieces, self._plain_chars, self._links = [], 0, 0


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z0-9]+", MODIFIER_CLASS_PATTERN.sub("", names))
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, tolerating numeric references too long for Python to convert."""
    return (
        html.unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text))
        if "&" in text
        else text
    )
