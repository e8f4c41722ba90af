"""Streaming HTML parser that splits a page into lines, each with a block's text and its tag count."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOT_TAGS = ("html", "body")
# Container tags group other blocks. Block tags are all those that break the text flow.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hr legend li".split()
    )
    | frozenset("ol p pre summary table tbody tfoot th thead tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea".split()
)
_IGNORED_TAGS |= {"title", "video"}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and attribute keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe a state or topic rather than the element's role, such as "comments-open" or "tag-cookies".
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed)|\S*[-_](?:enabled|disabled|free))(?!\S)"
)
_ARTICLE_CLASS = re.compile(r"(?<!\S)(?:article|entry|post|story)(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits. Truncated to nine digits, a value is still outside the Unicode range.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{100})0*([0-9]*)")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning lines ``[first, stop)``. ``furniture`` holds its boilerplate markers."""

    tag: str
    classes: str
    parent: "Block | None"
    furniture: frozenset[str]
    first: int
    stop: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS

    @property
    def is_story(self) -> bool:
        """Whether the tag or a class marks this block as article content."""
        return self.tag in ("article", "main") or bool(
            self.tag not in ROOT_TAGS and _ARTICLE_CLASS.search(self.classes)
        )


@dataclass(frozen=True, slots=True)
class Line:
    text: str
    tags: int
    link_share: float
    block: Block

    @property
    def unlinked_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order. The first block is the document root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(lambda match: f"&#0{match[1][:9]}", html))
    parser.close()
    return parser.lines, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state that applies to the text inside it."""

    tag: str
    block: Block
    unseen: bool
    linked: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, frozenset(), 0)]
        self._open = [_OpenElement("", self.blocks[0], unseen=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
            self._end(self._open[-1].block.tag)
        parent = self._open[-1]
        if not parent.unseen:
            # A single <br> is treated as whitespace. Two in a row start a new paragraph.
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_line()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        block = parent.block
        markers = _get_boilerplate_markers(tag, attributes)
        skip_text = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            block = Block(
                tag, attributes.get("class", ""), block, markers, len(self.lines)
            )
            self.blocks.append(block)
        elif markers and not (self._open_tags["pre"] or self._open_tags["code"]):
            skip_text = True
        self._open.append(
            _OpenElement(
                tag,
                block,
                skip_text,
                parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].linked:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base implementation raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page, so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._open:
            element.block.stop = len(self.lines)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if not element.unseen:
                    self._end_line()
                element.block.stop = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_share = self._link_chars / (len(text) - len(words) + 1)
            self.lines.append(Line(text, self._tags, link_share, self._open[-1].block))
            self._tags = 0
        self._parts.clear()
        self._link_chars, self._after_break = 0, False


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes or tag in (*ROOT_TAGS, "main"):
        return markers
    names = _MODIFIER_CLASS.sub("", attributes.get("class", ""))
    if tag not in HEADING_TAGS:
        # Heading ids are skipped because they are usually generated from the heading text.
        names += f" {attributes.get('id', '')}"
    if tag in _CONTAINER_TAGS:
        names += f" {attributes.get('itemprop', '')}"
        # Only use single-word labels, since longer ones are titles rather than element names.
        if attributes.get("aria-label", "").isalpha():
            names += f" {attributes['aria-label']}"
        if attributes.get("aria-hidden") == "true":
            markers |= {"hidden"}
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    return (
        markers
        | (_BOILERPLATE_WORDS & words)
        | (_BOILERPLATE_ROLES & {attributes.get("role")})
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
