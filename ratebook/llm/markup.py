"""Parse HTML into visible text blocks and classify each block by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones, ordered from least to most likely to contain the main content.
HIDDEN, CHROME, PLAIN, MAIN, ARTICLE = range(5)

# Tags and ARIA roles, grouped by their semantics in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd link mark meta nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe input label noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_CLOSED_BY_SIBLING = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th tr",
    "th": "td th tr",
}

# Class or id keywords that indicate boilerplate, and class names that only describe element state.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related"
    r"|share|sidebar|social|sponsor(ed)?|subscribe)(?![a-z])"
)
_STATE_NAME = re.compile(r"(?<!\S)(category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MENU_LINK_SHARE = 0.7


class Block(NamedTuple):
    """A text block. Siblings with the same tag and class, such as paragraphs, share a `family`."""

    text: str
    zone: int
    family: int


class _Element(NamedTuple):
    """An open element. `holder` is the depth of the nearest block element, including itself."""

    tag: str
    zone: int
    number: int
    family: int
    holder: int


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    role = attributes.get("role")
    style = attributes.get("style", "")
    if parent_zone == HIDDEN or tag in _HIDDEN_TAGS:
        return HIDDEN
    if tag in ("html", "body"):
        return parent_zone
    if "hidden" in attributes or _HIDDEN_STYLE.search(style):
        return HIDDEN
    if tag in _INLINE_TAGS or (tag == "header" and parent_zone == ARTICLE):
        return parent_zone
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)
    names = _STATE_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAME.search(names)
    ):
        return CHROME
    return (
        ARTICLE if "article" in (tag, role) and parent_zone != CHROME else parent_zone
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", PLAIN, 0, 0, 0)]
        self._n_open = Counter()
        self._families = {}
        self._n_elements = 0
        self._pieces, self._n_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block:
            self._end_what_a_sibling_ends(tag)
        parent = self._open[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        zone = _classify_zone(tag, attributes, parent.zone)
        if is_block and zone != HIDDEN:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        family = parent.family
        block_depth = parent.holder if tag in _INLINE_TAGS else len(self._open)
        if is_block:
            sibling_key = parent.number, tag, attributes.get("class")
            family = self._families.setdefault(sibling_key, len(self._families) + 1)
        self._n_elements += 1
        self._n_open[tag] += 1
        self._open.append(_Element(tag, zone, self._n_elements, family, block_depth))

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            element = self._open[-1]
            if element.zone != HIDDEN and element.tag not in _INLINE_TAGS:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].zone != HIDDEN:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_what_a_sibling_ends(self, tag: str) -> None:
        for _ in ("paragraph", "item"):
            block_tag = self._open[self._open[-1].holder].tag
            if block_tag == "p" or tag in _CLOSED_BY_SIBLING.get(block_tag, "").split():
                self.handle_endtag(block_tag)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = next(elem for elem in reversed(self._open) if elem.zone != HIDDEN)
            is_menu = (
                element.zone != ARTICLE
                and self._n_linked > _MENU_LINK_SHARE * len(text)
            )
            self.blocks.append(
                Block(text, CHROME if is_menu else element.zone, element.family)
            )
        self._pieces, self._n_linked = [], 0


def visible_blocks(html: str) -> list[Block]:
    """Return visible blocks in page order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. Outside an article, blocks with high link density
    are classified as boilerplate (`CHROME`).
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks
