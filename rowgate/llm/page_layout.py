"""Parse a web page into a tree of layout regions with text blocks.

Any string can be parsed, in linear time. Unclosed elements end with their parent or the page, and
stray end tags are ignored. Plain paragraphs and headings do not create regions: their content
belongs to the enclosing region.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d)")

# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption figcaption h1 h2 h3 h4 h5 h6 p pre summary".split()
)
_LIST_TAGS = set("dd dl dt figure li ol table tbody td tfoot th thead tr ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_SECTION_TAGS = _BOILERPLATE_TAGS | set(
    "article center details div fieldset hgroup main section".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LIST_TAGS | _SECTION_TAGS
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}

# Words in a class, id or role that mark an element as boilerplate rather than article content.
_BOILERPLATE_WORDS = set("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar
    widget
    """.split())
# Names such as "has-sidebar" describe the surrounding page, so they do not indicate boilerplate.
_MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}


@dataclass(slots=True)
class Region:
    """A layout element. `label` is its tag, id, classes and role, with digits removed.

    furniture: whether it is marked up as boilerplate (menu, advert, comment, etc.) or nested in it.
    main: whether it is marked up as the main article or nested in it.
    """

    label: str
    parent: int
    furniture: bool = False
    main: bool = False
    children: list[int] = field(default_factory=list)


class Block(NamedTuple):
    """A paragraph of text, with its region index and the number of characters inside links."""

    region: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An open element, with its content's innermost block and region, and hidden and link flags."""

    tag: str
    block: str
    region: int
    hidden: bool
    linked: bool


class PageLayout:
    """A parsed page: `regions` (parents first, body at index 0) and `blocks` in document order."""

    def __init__(self, page: str) -> None:
        self.regions = [Region("body", -1)]
        self.blocks = []
        self._open = [_OpenElement("", "", 0, False, False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        position = 0
        while match := _MARKUP.search(page, position):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, match[3])
            elif not match[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        self._text(page[position:])
        self._finish_block()

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.hidden:
            return
        if "&" in text:
            text = _decode_entities(text)
        self._parts.append(text)
        self._link_chars += parent.linked * len(text)

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._open[-1].region, text, link_chars))
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._text(" ")
        elif (tag == "hr" or tag in _BLOCK_TAGS) and not self._open[-1].hidden:
            self._finish_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if attribute_text.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS:
            return
        while tag in _CLOSED_BY.get(self._open[-1].block, ()):
            self._end(self._open[-1].block)

        _, block, region, hidden, linked = self._open[-1]
        attributes = _parse_attributes(attribute_text) if attribute_text else {}
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            block = tag
            region = self._region_for(tag, attributes, region)
        elif tag == "ins" or not self.regions[region].main:
            hidden = hidden or bool(_find_boilerplate_words(attributes))
        self._open.append(
            _OpenElement(tag, block, region, hidden, linked or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self._finish_block()
            return
        while True:
            innermost = self._open[-1]
            if innermost.tag in _BLOCK_TAGS and not innermost.hidden:
                self._finish_block()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                return

    def _region_for(self, tag: str, attributes: dict[str, str], parent: int) -> int:
        parent_region = self.regions[parent]
        names = [attributes.get(name, "") for name in ("id", "class", "role")]
        if not any(names) and (
            tag in _PARAGRAPH_TAGS
            or tag == "li"
            or parent_region.main
            and tag in _LIST_TAGS
        ):
            return parent
        is_main = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        boilerplate_markers = _find_boilerplate_words(
            attributes
        ) | _BOILERPLATE_TAGS & {tag}
        if self._open_tags["article"]:
            # A header inside an article contains its title, so it is not boilerplate.
            boilerplate_markers.discard("header")
        if tag == "main" and parent_region.furniture:
            self._acquit(parent)
        label = re.sub(r"\d+", "", " ".join([tag, *names]))
        parent_region.children.append(len(self.regions))
        is_boilerplate = parent_region.furniture or bool(boilerplate_markers)
        self.regions.append(
            Region(label, parent, is_boilerplate, parent_region.main or is_main)
        )
        return len(self.regions) - 1

    def _acquit(self, region: int) -> None:
        """Clear the boilerplate flag on ancestors of `<main>`: even a form there wraps the page."""
        while self.regions[region].furniture:
            self.regions[region].furniture = False
            region = self.regions[region].parent


def _parse_attributes(text: str) -> dict[str, str]:
    return {name: "".join(values) for name, *values in _ATTRIBUTE.findall(text.lower())}


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))


def _find_boilerplate_words(attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate words that start or end an id, class or role of up to three words."""
    matches = set()
    for attribute in attributes.keys() & {"id", "class", "role"}:
        for name in attributes[attribute].split():
            words = re.findall("[a-z]+", name)
            if 1 <= len(words) <= 3 and words[0] not in _MODIFIER_WORDS:
                matches |= _BOILERPLATE_WORDS & {words[0], words[-1]}
    return matches


def _decode_entities(text: str) -> str:
    """Decode character references, truncating to eight digits, which already exceeds Unicode."""
    return html.unescape(
        _OVERLONG_REFERENCE.sub(r"&#0\1", text) if "&#" in text else text
    )
