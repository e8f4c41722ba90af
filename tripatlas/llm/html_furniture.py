"""Detect boilerplate lines from a page's markup: menus, adverts, notices, reader comments and similar."""

import re
from collections import Counter

import numpy as np

from tripatlas.llm.batches import sizes_to_offsets
from tripatlas.llm.html_lines import HEADING_TAGS, Block, Line

# Outside paragraphs and headings, a line with a link density above this threshold is treated as a menu entry.
_MENU_LINK_SHARE = 0.8
# Blocks with these markers stay boilerplate even if they have a headline and more text than the article.
_NON_WRAPPER_MARKERS = frozenset("aside comments footer header".split())
# Headings of comment or related-article sections, in English, German, French and Spanish, with an optional count.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments?|replies|(?<=\d )responses?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|(?:leser)?kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def readable_line_mask(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Return a line mask that excludes boilerplate, menu entries and sections with a heading such as "12 comments"."""
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    markers: dict[Block | None, frozenset[str]] = {None: frozenset()}
    in_article: dict[Block | None, bool] = {None: False}
    for block in blocks:
        markers[block] = markers[block.parent] | boilerplate.get(block, frozenset())
        in_article[block] = in_article[block.parent] or block.is_story

    def is_readable(line: Line) -> bool:
        block = line.block
        if block.tag in HEADING_TAGS:
            # Keep headings in the article's own header, since it contains the title.
            return not markers[block] or (
                markers[block] == {"header"} and in_article[block]
            )
        return not markers[block] and (
            block.tag == "p" or line.link_share <= _MENU_LINK_SHARE
        )

    return np.array(
        [is_readable(line) for line in lines], bool
    ) & ~_find_appendix_lines(lines)


def _find_boilerplate_blocks(
    lines: list[Line], blocks: list[Block]
) -> dict[Block, frozenset[str]]:
    """Map boilerplate blocks to their markers, excluding marked blocks that wrap the article."""
    headlines_before = sizes_to_offsets([line.block.tag == "h1" for line in lines])
    has_heading = any(line.block.tag in HEADING_TAGS for line in lines)
    main_block = next(
        (block for block in blocks if block.tag == "main" and block.first < block.stop),
        None,
    )

    def has_headline(block: Block) -> bool:
        return headlines_before[block.stop] > headlines_before[block.first]

    boilerplate: dict[Block, frozenset[str]] = {}
    nearest_marked: dict[Block | None, Block | None] = {None: None}
    comment_blocks = _find_nested_articles(lines, blocks)
    for block in blocks:
        markers = (
            (block.furniture | {"comment"})
            if block in comment_blocks
            else block.furniture
        )
        if markers:
            boilerplate[block] = markers
        nearest_marked[block] = block if markers else nearest_marked[block.parent]
    text_chars: Counter[Block | None] = Counter()
    for line in lines:
        if line.block.tag not in HEADING_TAGS:
            text_chars[nearest_marked[line.block]] += line.unlinked_chars

    def wraps_content(block: Block) -> bool:
        """Check whether the block wraps the main content, e.g. a page-wide form or "sidebar-layout" element."""
        if (
            main_block
            and block.first <= main_block.first
            and main_block.stop <= block.stop
        ):
            return True
        has_title = has_headline(block) or (
            has_heading and block.stop - block.first == len(lines)
        )
        return (
            has_title
            and text_chars[block] > text_chars[None]
            and not block.furniture & _NON_WRAPPER_MARKERS
        )

    # Visit inner blocks first, so that a wrapper's text also counts towards its nearest marked ancestor.
    for block in reversed(list(boilerplate)):
        if wraps_content(block):
            del boilerplate[block]
            if ancestor := nearest_marked[block.parent]:
                text_chars[ancestor] += text_chars[block]
    return boilerplate


def _find_nested_articles(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Find articles nested in an article that has its own paragraphs, the HTML convention for comments."""
    nearest_article: dict[Block | None, Block | None] = {None: None}
    for block in blocks:
        nearest_article[block] = (
            block if block.tag == "article" else nearest_article[block.parent]
        )
    articles_with_text = {
        nearest_article[line.block]
        for line in lines
        if line.block.tag == "p" and not line.block.parent.furniture
    } - {None}
    return {
        block
        for block in blocks
        if block.tag == "article"
        and nearest_article[block.parent] in articles_with_text
    }


def _find_appendix_lines(lines: list[Line]) -> np.ndarray:
    """Flag lines from an appendix heading to the end of its parent, or to the next heading of equal or higher rank."""
    in_appendix = np.zeros(len(lines), bool)
    heading_tag = ""
    stop = 0
    for i, line in enumerate(lines):
        block = line.block
        if block.tag in HEADING_TAGS and (i >= stop or block.tag <= heading_tag):
            starts_appendix = block.tag != "h1" and _APPENDIX_HEADING.fullmatch(
                line.text
            )
            heading_tag = block.tag
            stop = block.parent.stop if starts_appendix else 0
        in_appendix[i] = i < stop
    return in_appendix
