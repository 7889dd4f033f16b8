"""Extract the main content of a page (Weninger, Hsu and Han, "CETR: content extraction via tag ratios").

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and 2-means clustering finds the threshold between
sparse and dense lines. Elements are scored by their dense text, and the top one becomes the content region. Using a
whole element keeps its headings and short paragraphs, and excludes dense text elsewhere, such as comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from tastewatch.llm.kernels.furniture import (
    LANDMARK_TAGS,
    LEAD_LINES,
    find_content_candidates,
)
from tastewatch.llm.kernels.markup import Element
from tastewatch.llm.kernels.outline import Outline
from tastewatch.llm.kernels.strings import split_text_batches

MAX_BATCH_BYTES = 2**20
SMOOTHING_RADIUS = 2
GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) ** 2)
# Tags that may contain an article, and tags that wrap the whole page.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
ROOT_TAGS = ("", "html", "body")
# Score multiplier for the element that contains or follows the page's headline.
HEADLINE_BONUS = 3


def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the HTML in each batch's last column, ``text``, with its extracted main text."""
    for pages in split_text_batches(batches, MAX_BATCH_BYTES):
        extracted = pa.array(map(main_text, pages["text"].to_pylist()), pa.string())
        yield pages.set_column(pages.num_columns - 1, "text", extracted)


def main_text(html: str) -> str:
    page = Outline(html)
    candidates, headline = find_content_candidates(page)
    if not candidates:
        return ""
    is_dense = classify_dense_lines(_compute_text_to_tag_ratios(page, candidates))
    region = _find_content_region(page, candidates, headline, is_dense)
    return "\n".join(
        page.lines[idx].text
        for idx in _filter_body_text(page, region, headline, is_dense)
    )


def classify_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the lines whose smoothed ratio falls in the upper of two clusters.

    The lower centroid is fixed at zero, so that a page containing only article text is not split in two. Ratios
    are log-scaled, so that one very long paragraph does not make all others look sparse.
    """
    smoothed = np.convolve(np.log1p(ratios), GAUSSIAN_KERNEL)[
        SMOOTHING_RADIUS:-SMOOTHING_RADIUS
    ]
    is_dense = smoothed >= smoothed.max() / 2
    while (
        expanded_mask := smoothed >= smoothed[is_dense].mean() / 2
    ).sum() > is_dense.sum():
        is_dense = expanded_mask
    return is_dense


def _compute_text_to_tag_ratios(page: Outline, candidates: list[int]) -> np.ndarray:
    """Return the characters per tag for each line. Link text and boilerplate are treated as markup."""
    ratios = np.zeros(len(page.lines))
    ratios[candidates] = [
        page.lines[idx].n_own_chars / max(1, page.lines[idx].n_tags)
        for idx in candidates
    ]
    return ratios


def _find_content_region(
    page: Outline, candidates: list[int], headline: int | None, is_dense: np.ndarray
) -> list[int]:
    """Return the line indices of the top-scoring element, plus the headline and any sibling article content."""
    landmark_lines = _filter_to_landmarks(page, candidates)
    eligible = landmark_lines or candidates
    dense_lines = [idx for idx in eligible if is_dense[idx]] or eligible
    best_block = _select_content_block(page, dense_lines, headline)
    count_links = page.total(lambda line: line.is_link, candidates)
    container = next(
        (block for block in best_block.lineage() if block.tag == "article"), None
    )
    container = container or _expand_to_parent_block(page, best_block, count_links)
    span = page.spans[container]
    sibling_lines = set(
        _find_sibling_content(page, container, headline, count_links, is_dense)
    )
    region = [idx for idx in eligible if idx in span or idx in sibling_lines]
    if not landmark_lines and container.tag in ROOT_TAGS:
        region = _find_dense_line_range(page, dense_lines, region, headline)
    if headline is not None and region:
        lead_lines = [idx for idx in candidates if headline <= idx < region[0]]
        if len(lead_lines) <= LEAD_LINES:
            region = [idx for idx in lead_lines if idx in eligible] + region
    return region


def _filter_to_landmarks(page: Outline, candidates: list[int]) -> list[int]:
    """Return the lines in ``<article>``, falling back to ``<main>``, plus every ``<h1>``. Teasers are ignored."""
    headlines = [idx for idx in candidates if page.lines[idx].block.tag == "h1"]
    for tag in LANDMARK_TAGS:
        landmark_blocks = page.within(page.tagged(tag))
        landmark_lines = {
            idx for idx in candidates if page.lines[idx].block in landmark_blocks
        }
        landmark_chars, total_chars = (
            sum(page.lines[idx].n_own_chars for idx in lines)
            for lines in (landmark_lines, candidates)
        )
        if not landmark_lines.isdisjoint(headlines) or landmark_chars > (
            total_chars / 4 if headlines else total_chars / 10
        ):
            return sorted(landmark_lines.union(headlines))
    return []


def _select_content_block(
    page: Outline, dense_lines: list[int], headline: int | None
) -> Element:
    """Return the block directly containing the most dense text. Single-line blocks count towards their parent."""
    container_by_block: dict[Element, Element] = {}
    for block in page.blocks:
        is_container = block.tag in LANDMARK_TAGS or (
            block.tag in CONTAINER_TAGS and len(page.spans[block]) > 1
        )
        container_by_block[block] = (
            block if is_container else container_by_block.get(block.outer_block, block)
        )
    scores: Counter[Element] = Counter()
    for idx in dense_lines:
        scores[container_by_block[page.lines[idx].block]] += page.lines[idx].n_own_chars
    if (
        headline is not None
        and (first_body_line := next((i for i in dense_lines if i > headline), None))
        is not None
    ):
        scores[container_by_block[page.lines[first_body_line].block]] *= HEADLINE_BONUS
    return max(scores, key=scores.get)


def _expand_to_parent_block(
    page: Outline, content_block: Element, count_links: Callable[[range], int]
) -> Element:
    """Walk up from ``content_block`` while it is a section or one of several similar blocks of body text."""
    while (
        parent := content_block.outer_block
    ) is not None and content_block.tag not in LANDMARK_TAGS:
        n_similar = sum(
            block.is_like(content_block) and not count_links(page.spans[block])
            for block in page.children[parent]
        )
        if not (
            (content_block.tag == "section" and parent.tag != "body")
            or (content_block.classes and n_similar > 1)
        ):
            break
        content_block = parent
    return content_block


def _find_sibling_content(
    page: Outline,
    container: Element,
    headline: int | None,
    count_links: Callable[[range], int],
    is_dense: np.ndarray,
) -> Iterator[int]:
    """Yield body text lines from siblings of ``container`` if the parent has the headline, making it the article."""
    parent = container.outer_block
    if (
        headline is None
        or container.tag in LANDMARK_TAGS
        or parent is None
        or parent.tag in ROOT_TAGS
    ):
        return
    if page.spans[parent].start <= headline < page.spans[container].start:
        for block in page.children[parent]:
            span = page.spans[block]
            first_block = page.lines[span.start].block
            is_continuation = (
                first_block.tag == "p"
                and first_block.outer_block is block
                and (len(span) > 1 or block.is_like(container))
            )
            is_content = block.tag not in CONTAINER_TAGS or (
                is_continuation and is_dense[span.start : span.stop].any()
            )
            if is_content and span.start > headline and not count_links(span):
                yield from span


def _find_dense_line_range(
    page: Outline, dense_lines: list[int], region: list[int], headline: int | None
) -> list[int]:
    """Return the range spanning the dominant tag's dense lines and adjacent prose, for pages with no container."""
    dense_lines = [idx for idx in dense_lines if idx >= (headline or 0)] or dense_lines
    chars_by_tag: Counter[str] = Counter()
    for idx in dense_lines:
        chars_by_tag[page.lines[idx].block.tag] += page.lines[idx].n_own_chars
    dominant_tag = max(chars_by_tag, key=chars_by_tag.get)
    body_lines = [
        idx for idx in dense_lines if page.lines[idx].block.tag in (dominant_tag, "p")
    ]
    lines = ((idx, page.lines[idx]) for idx in region)
    prose_lines = {
        idx
        for idx, line in lines
        if line.block.tag not in CONTAINER_TAGS and not line.is_link
    }
    first, last = body_lines[0], body_lines[-1]
    while first - 1 in prose_lines:
        first -= 1
    while last + 1 in prose_lines:
        last += 1
    return [idx for idx in region if first <= idx <= last]


def _filter_body_text(
    page: Outline, region: list[int], headline: int | None, is_dense: np.ndarray
) -> list[int]:
    """Drop dangling headings and link-only lines from ``region``, except for link paragraphs within the body text."""
    text_lines = [idx for idx in region if not page.lines[idx].is_link]
    while (
        len(text_lines) > 1
        and text_lines[-1] != headline
        and _is_heading_with_content(page, text_lines[-1])
    ):
        text_lines.pop()
    body_range = range(text_lines[0], text_lines[-1]) if text_lines else ()
    return sorted(
        {
            *text_lines,
            *(
                idx
                for idx in region
                if idx in body_range
                and is_dense[idx]
                and page.lines[idx].block.tag == "p"
            ),
        }
    )


def _is_heading_with_content(page: Outline, line_idx: int) -> bool:
    line = page.lines[line_idx]
    return line.is_heading and line_idx + 1 in page.spans[line.block.outer_block]
