"""Parse possibly malformed HTML into a token stream and text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from math import inf

# Inline elements do not end a block, void elements have no content, and skipped ones show no prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Elements that are implicitly closed by the next start tag in the same group.
_SIBLING_TAG_GROUPS = {"li": "li", "dd": "dd", "dt": "dd", "td": "td", "th": "td"}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog foot footer header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# An article over this many times the length of the page's other prose is treated as main content,
# regardless of class names.
_MAIN_ARTICLE_LEAD = 5

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
# Modifier classes such as "has-comments" describe a property of the element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag)[-_A-Z]\S*"
)
_LABEL_WORD_PATTERN = re.compile("[A-Z0-9]+(?![a-z0-9])|[A-Z]?[a-z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Region(IntEnum):
    """How strongly the markup indicates that a block is main content."""

    UNMARKED = 0
    NAMED_CONTENT = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True)
class Extent:
    """An element's token range ``[start, end)``. ``outer`` is the extent of its parent."""

    start: int
    outer: "Extent | None"
    end: float = inf


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, spanning the token range ``[start, end)``."""

    text: str
    start: int
    end: int
    element: Extent
    region: Region
    is_title: bool
    is_links: bool
    is_furniture: bool = False


@dataclass(frozen=True)
class Page:
    """A parsed page: space-separated tokens (block-level tags and words) and text blocks."""

    tokens: str
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(
        _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    parser.add_text(parts[0])
    for closing_slash, name, attributes, text in zip(
        *(parts[group::5] for group in (2, 3, 4, 5))
    ):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


@dataclass(frozen=True, slots=True)
class _Tag:
    token: str
    hidden: bool
    furniture: frozenset[str]
    region: Region


@dataclass(slots=True)
class _Furniture:
    """A candidate boilerplate element and statistics about its content."""

    labels: frozenset[str]
    by_tag: bool
    outer: "_Furniture | None"
    n_words: int = 0
    has_title: bool = False
    has_main: bool = False
    counts: bool = True


@dataclass(slots=True)
class _Element:
    """An open element and its inherited state. ``block`` is the nearest block element's depth."""

    name: str
    block: int
    hidden: bool
    in_link: bool
    region: Region
    furniture: _Furniture | None
    extent: Extent


class _PageParser:
    def __init__(self):
        self._open = [
            _Element("", 0, False, False, Region.UNMARKED, None, Extent(0, None))
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._tokens: list[str] = []
        self._n_tokens = 0
        self._text: list[str] = []
        self._link_chars = 0
        self._blocks: list[tuple[Block, _Furniture | None]] = []
        self._furniture: list[_Furniture] = []
        self._articles: list[tuple[Extent, _Furniture | None]] = []

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._text.append(text := unescape(text))
            self._link_chars += len(text.strip()) if element.in_link else 0

    def open(self, name: str, attributes: str) -> None:
        tag = _classify(
            name, attributes if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        if name not in _INLINE_TAGS:
            self._end_block(tag.token)
            block_name = self._open[self._open[-1].block].name
            follows_sibling = name in _SIBLING_TAG_GROUPS and _SIBLING_TAG_GROUPS[
                name
            ] == _SIBLING_TAG_GROUPS.get(block_name)
            if follows_sibling or (block_name == "p" and name != "br"):
                self._unwind(self._open[-1].block)
        if name in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return

        parent, depth = self._open[-1], len(self._open)
        boilerplate = parent.furniture
        if tag.furniture:
            boilerplate = _Furniture(
                tag.furniture, name in _BOILERPLATE_TAGS - {"form"}, boilerplate
            )
            self._furniture.append(boilerplate)
        if boilerplate and tag.region == Region.MAIN:
            boilerplate.has_main = True
        extent = Extent(self._n_tokens, parent.extent)
        if tag.region == Region.ARTICLE > parent.region:
            self._articles.append((extent, boilerplate))
        self._depths[name].append(depth)
        self._open.append(
            _Element(
                name,
                parent.block if name in _INLINE_TAGS else depth,
                parent.hidden or tag.hidden,
                parent.in_link or name == "a",
                max(parent.region, tag.region),
                boilerplate,
                extent,
            )
        )

    def close(self, name: str) -> None:
        depths = self._depths[name]
        if name not in _INLINE_TAGS:
            self._end_block(f"</{name}>")
        elif name not in _SKIPPED_TAGS and depths and depths[-1] < self._open[-1].block:
            return
        if depths:
            self._unwind(depths[-1])

    def finish(self) -> Page:
        """Flag boilerplate blocks and return the page.

        A wrapper around the whole article, such as a form or "sidebar-left", is not boilerplate.
        """
        self._end_block("</>")
        for child in reversed(self._furniture):
            if parent := child.outer:
                parent.n_words += child.n_words
                parent.has_title |= child.has_title
                parent.has_main |= child.has_main
        n_words = sum(block.end - block.start for block, _ in self._blocks)
        for candidate in self._furniture:
            wraps_article = candidate.has_main or (
                candidate.has_title and 2 * candidate.n_words > n_words
            )
            candidate.counts = not wraps_article or bool(
                candidate.outer and candidate.outer.counts
            )
        for block, boilerplate in self._blocks:
            block.is_furniture = bool(boilerplate and boilerplate.counts)
        if self._articles and all(
            container and container.counts for _, container in self._articles
        ):
            self._spare_main_article()
        return Page(" ".join(self._tokens), [block for block, _ in self._blocks])

    def _spare_main_article(self) -> None:
        """Keep the largest article despite boilerplate class names if little other prose remains."""
        extent, container = max(
            self._articles,
            key=lambda article: min(article[0].end, self._n_tokens) - article[0].start,
        )
        article_blocks = [
            block
            for block, boilerplate in self._blocks
            if boilerplate is container and extent.start <= block.start < extent.end
        ]
        while container and not (container.counts and container.by_tag):
            container = container.outer
        other_blocks = (
            other
            for other, _ in self._blocks
            if not (other.is_furniture or other.is_links)
        )
        if not container and _length(article_blocks) > _MAIN_ARTICLE_LEAD * _length(
            other_blocks
        ):
            for block in article_blocks:
                block.is_furniture = False

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            closed = self._open.pop()
            closed.extent.end = self._n_tokens
            self._depths[closed.name].pop()

    def _end_block(self, token: str) -> None:
        if self._text:
            if words := "".join(self._text).split():
                self._add_block(" ".join(words), len(words))
            self._text, self._link_chars = [], 0
        self._tokens.append(token)
        self._n_tokens += 1

    def _add_block(self, text: str, n_words: int) -> None:
        element, start = self._open[-1], self._n_tokens
        name = self._open[element.block].name
        boilerplate = element.furniture
        if (
            boilerplate
            and element.region
            and boilerplate.labels == {"header"}
            and name[1:].isdigit()
        ):
            # Headings in an article's own header are part of the article content.
            boilerplate = boilerplate.outer
        if boilerplate:
            boilerplate.has_title |= name == "h1"
            boilerplate.n_words += 0 if name == "h1" else n_words
        is_link_dense = 3 * self._link_chars > 2 * len(text)
        self._tokens.append(text)
        self._n_tokens = end = start + n_words
        block = Block(
            text,
            start,
            end,
            element.extent,
            element.region,
            name == "h1",
            is_link_dense,
        )
        self._blocks.append((block, boilerplate))


def _length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


@lru_cache(maxsize=1024)
def _classify(name: str, attributes: str) -> _Tag:
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    ignore_labels = name in ("html", "body", "main") or name[1:].isdigit()
    raw_words = (
        []
        if ignore_labels
        else _LABEL_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", labels))
    )
    words = {
        word.lower()[:-1] if word[-1].isdigit() else word.lower() for word in raw_words
    }
    is_hidden = (
        name in _SKIPPED_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    if name in _INLINE_TAGS:
        return _Tag(
            "", is_hidden or bool(words & _ADVERT_WORDS), frozenset(), Region.UNMARKED
        )

    if name == "article" or attrs.get("itemprop") == "articleBody":
        region = Region.ARTICLE
    elif name == "main" or attrs.get("role") == "main":
        region = Region.MAIN
    else:
        region = Region.NAMED_CONTENT if words & _CONTENT_WORDS else Region.UNMARKED
    token = f"<{'.'.join([name, *sorted(filter(str.isalpha, words))])}>"
    return _Tag(
        token,
        is_hidden,
        _BOILERPLATE_TAGS & {name} | _BOILERPLATE_WORDS & words,
        region,
    )
