"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Main content has a high ratio of text to markup. Each line's ratio is smoothed with those of its neighbours, and
the lines are split into a high-density and a low-density cluster. The dense lines determine the content region,
which is then expanded to its element's boundaries, to retain the article's short lines, and to other dense
regions under the same headline.
"""

from collections import Counter
from collections.abc import Hashable
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripatlas.llm.batches import Columns, map_texts, sizes_to_offsets
from tripatlas.llm.documents import clean_text_column
from tripatlas.llm.html_furniture import readable_line_mask
from tripatlas.llm.html_lines import (
    HEADING_TAGS,
    ROOT_TAGS,
    Block,
    Line,
    parse_html_lines,
)

# Score multiplier for a region that follows a headline.
_HEADLINE_WEIGHT = 4


def extract_pages(pages_df: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Extract the main content of each row's ``html``, returning ``page_id``, ``url`` and ``text`` (a line per block).

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Null, empty and boilerplate-only
    pages produce empty text. Malformed markup and pages of any length or nesting depth are parsed in full.
    Duplicate rows and null ids are preserved, other columns are ignored, and no shuffle is required.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_main_text(html, smoothing) for html in batch["text"].to_pylist()
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_df = pages_df.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        clean_text_column("html").alias("text"),
    )
    return map_texts(html_df, extract_batch, "page_id bigint, url string, text string")


def extract_main_text(html: str, smoothing: float = 1.0) -> str:
    lines, blocks = parse_html_lines(html)
    is_readable = readable_line_mask(lines, blocks)
    if not is_readable.any():
        return ""
    # Link text and boilerplate score zero. The log scale stops one huge paragraph from forming its own cluster.
    ratios = (
        np.log1p([line.unlinked_chars / max(line.tags, 1) for line in lines])
        * is_readable
    )
    smoothed = gaussian_smooth(ratios, smoothing)
    is_dense = is_readable & (
        smoothed >= min(cluster_threshold(smoothed), smoothed[is_readable].max())
    )
    start, stop = _find_content_region(lines, blocks, is_readable, is_dense)
    return "\n".join(lines[i].text for i in range(start, stop) if is_readable[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the high cluster's smallest value, for the two-cluster split that minimises squared error.

    The low cluster's centroid is fixed at zero, so a page containing only content is not split in the middle.
    """
    descending = np.sort(values)[::-1]
    return descending[
        (np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)).argmax()
    ]


def _find_content_region(
    lines: list[Line],
    blocks: list[Block],
    is_readable: np.ndarray,
    is_dense: np.ndarray,
) -> tuple[int, int]:
    """Return the line range of the element or sibling group with the most dense text, plus adjacent content."""
    containers = _map_blocks_to_containers(blocks)
    regions = [_region_key(containers[line.block]) for line in lines]
    headlines = [i for i in np.flatnonzero(is_readable) if lines[i].block.tag == "h1"]
    best_region, headline_idx = _select_best_region(
        lines, regions, headlines, np.flatnonzero(is_dense)
    )
    region_lines = [i for i, region in enumerate(regions) if region == best_region]
    container = containers[lines[region_lines[0]].block]
    span = range(container.first, containers[lines[region_lines[-1]].block].stop)
    if (
        container.stop - container.first == 1
        and not container.classes
        and (container.parent or container).tag in ROOT_TAGS
    ):
        # Top-level single-line elements without a class may be unrelated, so select them by density alone.
        region_lines = []
    # The headline's container may have a lead paragraph before the region, or a conclusion after it.
    article = (
        containers[lines[headline_idx].block]
        if headline_idx < span.start
        else container
    )
    if article.tag not in ROOT_TAGS and span.stop <= article.stop:
        region_lines += [
            i
            for i in range(article.first, article.stop)
            if containers[lines[i].block] is article
        ]
    content_lines = region_lines + [
        i for i in span if is_dense[i] or lines[i].block.tag == "td"
    ]
    if headline_idx < span.stop and (
        ancestor := _find_common_ancestor(lines, containers, headline_idx, span)
    ):
        candidates = [i for i in range(headline_idx, ancestor.stop) if is_readable[i]]
        content_lines += _find_extra_content_lines(
            lines, containers, is_dense, span, candidates, ancestor.tag in ROOT_TAGS
        )
    start = min(content_lines)
    # Include preceding headings, since the title is often just outside the paragraphs' container.
    for i in np.flatnonzero(is_readable[:start])[::-1]:
        if lines[start].block.tag == "h1" or lines[i].block.tag not in HEADING_TAGS:
            break
        start = i
    return start, max(content_lines) + 1


def _find_common_ancestor(
    lines: list[Line], containers: dict[Block, Block], headline_idx: int, span: range
) -> Block | None:
    """Return the element containing the headline and selected region, or None if the headline belongs to other text."""
    ancestors = [containers[lines[headline_idx].block]]
    while ancestors[-1].parent:
        ancestors.append(containers[ancestors[-1].parent])
    body_lines_before = sizes_to_offsets(
        [line.block.tag not in HEADING_TAGS for line in lines]
    )
    nearest_with_text = next(
        (
            block
            for block in ancestors
            if body_lines_before[block.stop] > body_lines_before[block.first]
        ),
        None,
    )
    common_ancestors = [
        block
        for block in ancestors
        if block.first <= span.start and span.stop <= block.stop
    ]
    ancestor = nearest_with_text if nearest_with_text in common_ancestors else None
    if ancestor and headline_idx < span.start:
        return ancestor
    # A headline inside one section applies to sibling sections only if the markup groups them as one article.
    return next((block for block in common_ancestors if block.is_story), ancestor)


def _find_extra_content_lines(
    lines: list[Line],
    containers: dict[Block, Block],
    is_dense: np.ndarray,
    span: range,
    candidates: list[int],
    is_top_level: bool,
) -> list[int]:
    """Filter ``candidates``, the lines following a headline, to those in dense elements outside the selected region."""
    mean_length = np.mean([len(lines[i].text) for i in span if is_dense[i]])

    def is_content(container: Block) -> bool:
        # One or two lines starting with short, bare text indicate a teaser, a legal notice or a commenter's name.
        first_line = lines[container.first]
        is_snippet = (
            container.stop - container.first <= 2
            and first_line.block.is_container
            and 2 * len(first_line.text) < mean_length
        )
        return container.tag not in ("article", *ROOT_TAGS) and not is_snippet

    container_by_line = {
        i: containers[lines[i].block] for i in candidates if i not in span
    }
    content_containers = set(
        filter(
            is_content,
            {container for i, container in container_by_line.items() if is_dense[i]},
        )
    )
    body_lines = (
        i for i in container_by_line if lines[i].block.tag not in HEADING_TAGS
    )
    # Top-level text has no enclosing element to mark its end, so stop at the first non-content line.
    select = takewhile if is_top_level else filter
    return list(
        select(lambda i: container_by_line[i] in content_containers, body_lines)
    )


def _select_best_region(
    lines: list[Line],
    regions: list[Hashable],
    headlines: list[int],
    dense_lines: np.ndarray,
) -> tuple[Hashable, int]:
    """Return the region with the most dense text and its headline index, preferring an ``article`` with a headline."""
    dense_chars: Counter[Hashable] = Counter()
    for i in dense_lines:
        dense_chars[regions[i]] += len(lines[i].text)
    headline_by_region: dict[Hashable, int] = {}
    for headline_idx, next_dense in zip(
        headlines, np.searchsorted(dense_lines, headlines, side="right"), strict=True
    ):
        if next_dense < len(dense_lines):
            headline_by_region.setdefault(
                regions[dense_lines[next_dense]], headline_idx
            )

    def score_region(region: Hashable) -> tuple[bool, int]:
        if region not in headline_by_region:
            return False, dense_chars[region]
        is_article = (
            isinstance(region, Block)
            and region.tag == "article"
            and regions[headline_by_region[region]] is region
        )
        return is_article, dense_chars[region] * _HEADLINE_WEIGHT

    best_region = max(dense_chars, key=score_region)
    return best_region, headline_by_region.get(
        best_region, min(headlines, default=len(lines))
    )


def _map_blocks_to_containers(blocks: list[Block]) -> dict[Block, Block]:
    """Map each block to its outermost enclosing article, falling back to the nearest container."""
    containers = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        parent_container = containers[block.parent]
        containers[block] = (
            block
            if block.is_container and parent_container.tag != "article"
            else parent_container
        )
    return containers


def _region_key(container: Block) -> Hashable:
    """Return a key that groups siblings into one region if they are sections, share a class or are single lines."""
    is_groupable = container.tag != "article" and (
        container.tag == "section"
        or container.classes
        or container.stop - container.first == 1
    )
    return (
        (container.parent, container.tag, container.classes)
        if is_groupable
        else container
    )
