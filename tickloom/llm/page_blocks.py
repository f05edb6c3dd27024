"""Parse a web page into text blocks with features for boilerplate classification."""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not visible page text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_ROOT_TAGS = frozenset(["", "html", "body"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text. All other block elements are treated as containers.
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply respond search share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Generic layout keywords that say nothing about an element's content.
_LAYOUT_WORDS = frozenset(
    "block box card cell clearfix col column columns container flex grid inner item module panel"
    " row span wrap wrapper".split()
)
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """Text between block-level tags, with character references decoded and whitespace collapsed.

    ``in_furniture`` and ``in_content`` mean the enclosing markup indicates boilerplate or content,
    respectively. ``beside_content`` means the page has a content region that excludes this block.
    ``in_bulk`` means the block is in the main container (the one with the most body text), in a
    similar container, or between a headline and the main container (``in_lead``). ``is_loose``
    means the markup doesn't delimit the main text: it is set in the last two cases and on pages
    with no containers or footer.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    is_headline: bool
    in_furniture: bool
    in_content: bool
    beside_content: bool
    in_bulk: bool
    in_lead: bool
    is_loose: bool


def text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Accepts any string, even malformed HTML."""
    parser = _BlockParser()
    # Overlong numeric references are invalid code points and can exceed Python's int parsing limit.
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    _mark_regions(parser.elements)
    has_content = any(
        run.owner.in_content and not run.owner.in_furniture for run in parser.runs
    )
    _mark_main_container(parser.elements, parser.runs, has_content)
    lead_range = _find_lead_range(parser.runs)
    is_flat = any(
        element.in_bulk and element.tag in _ROOT_TAGS for element in parser.elements
    )
    is_flat &= not any(last_run.owner.in_furniture for last_run in parser.runs[-1:])
    return [
        Block(
            text,
            n_words,
            link_density,
            is_heading=owner.tag in _HEADING_TAGS,
            is_headline=owner.tag == "h1",
            in_furniture=owner.in_furniture,
            in_content=owner.in_content,
            beside_content=has_content and not owner.in_content,
            in_bulk=owner.in_bulk or owner.like_bulk or index in lead_range,
            in_lead=index in lead_range,
            is_loose=is_flat or owner.like_bulk or index in lead_range,
        )
        for index, (text, n_words, link_density, owner) in enumerate(parser.runs)
    ]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    names: str = ""
    is_unseen: bool = False
    # Nearest enclosing block element and container; either may be this element itself.
    block: _Element | None = None
    container: _Element | None = None
    words: float = 0
    has_headline: bool = False
    in_furniture: bool = False
    in_content: bool = False
    in_bulk: bool = False
    like_bulk: bool = False


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    owner: _Element


class _BlockParser(HTMLParser):
    """Collects text runs and elements in document order."""

    def __init__(self) -> None:
        super().__init__()
        self._current = root = _Element("")
        root.block = root.container = root
        self.elements: list[_Element] = [root]
        self.runs: list[_TextRun] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif is_block and self._current.is_unseen == self._current.block.is_unseen:
            while (
                open_tag := self._current.block.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
            if not self._current.is_unseen:
                self._end_run()
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        parent = self._current
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).strip()
        element = _Element(
            tag, parent, names, parent.is_unseen or tag in _HIDDEN_TAGS or is_hidden
        )
        element.block = element if is_block else parent.block
        element.container = (
            element if is_block and tag not in _PROSE_TAGS else parent.container
        )
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._current.block is self._current and not self._current.is_unseen:
                self._end_run()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            if self._open["a"]:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![...>" as a comment, as browsers do; the base class raises on most such sections.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _end_run(self) -> None:
        if words := "".join(self._parts).split():
            text, owner = " ".join(words), self._current.block
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.runs.append(_TextRun(text, len(words), link_density, owner))
            owner.words += len(words) * (1 - link_density)
            owner.has_headline |= owner.tag == "h1" and link_density < 1
        self._parts, self._linked_chars = [], 0


@functools.lru_cache(maxsize=4096)
def _name_words(names: str) -> frozenset[str]:
    semantic_names = (
        name for name in names.split() if not name.startswith(_STATE_PREFIXES)
    )
    return frozenset(
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    )


def _mark_regions(elements: list[_Element]) -> None:
    """Set the boilerplate and content region flags on each element."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline
    for element in descendants:
        parent = element.parent
        tag = element.tag
        names = _name_words(element.names)
        is_page_header = (tag == "header" or "header" in names) and not (
            parent.in_content and element.has_headline
        )
        is_boilerplate = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or bool(names & _BOILERPLATE_WORDS)
        )
        # A form or a "sidebar layout" around the headline and most of the text is only a wrapper.
        is_wrapper = element.has_headline and 2 * element.words > root.words
        is_wrapper |= tag in _ROOT_TAGS
        is_content = tag in _CONTENT_TAGS or bool(names & _CONTENT_WORDS)
        element.in_furniture = parent.in_furniture or (
            is_boilerplate and not is_wrapper
        )
        element.in_content = parent.in_content or (is_content and tag not in _ROOT_TAGS)


def _mark_main_container(
    elements: list[_Element], runs: list[_TextRun], has_content: bool
) -> None:
    """Mark the container with the most body text, or its enclosing ``<article>`` if it has one."""
    scores: Counter[_Element] = Counter()
    for _, n_words, link_density, owner in runs:
        if not owner.in_furniture and owner.in_content == has_content:
            scores[owner.container] += n_words * (1 - link_density)
            if owner.container.parent:
                scores[owner.container.parent] += n_words * (1 - link_density) / 2
    # Boost containers with a headline so they outrank long comments elsewhere on the page.
    headline_containers = (
        run.owner.container for run in runs if run.owner.has_headline
    )
    for container in {
        container for container in headline_containers if container in scores
    }:
        scores[container] *= 4
    main_container = article = max(scores, key=scores.get, default=None)
    while article and article.tag != "article":
        article = article.parent
    if not main_container:
        return
    (article or main_container).in_bulk = True
    # The main text may be split across sections or containers with the same class, id and role.
    has_semantic_name = bool(main_container.names) and _LAYOUT_WORDS.isdisjoint(
        _name_words(main_container.names)
    )
    may_be_split = not article and (
        has_semantic_name
        or (main_container.tag == "section" and main_container.in_content)
    )
    for element in elements[1:]:
        is_similar = may_be_split and (element.tag, element.names) == (
            main_container.tag,
            main_container.names,
        )
        element.in_bulk |= element.parent.in_bulk
        element.like_bulk = not element.in_bulk and (
            is_similar or element.parent.like_bulk
        )


def _find_lead_range(runs: list[_TextRun]) -> range:
    """Return the run indices from the nearest preceding headline up to the main container.

    The range is empty if the main container has its own headline.
    """
    headline_index = None
    if not any(run.owner.in_bulk and run.owner.tag == "h1" for run in runs):
        for index, (_, _, _, owner) in enumerate(runs):
            if owner.in_bulk:
                return range(index if headline_index is None else headline_index, index)
            if owner.tag == "h1" and not owner.in_furniture:
                headline_index = index
    return range(0)
