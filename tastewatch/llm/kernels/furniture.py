"""Detect boilerplate around an article from element tags and attributes, falling back to structural heuristics.

Comments and notices are as text-dense as articles, so text-to-tag ratios alone would not filter them out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tastewatch.llm.kernels.markup import Element, Line
from tastewatch.llm.kernels.outline import Outline

LANDMARK_TAGS = ("article", "main")
HEADLINE_TAGS = ("h1", "h2", "h3")
ARTICLE_CLASS = re.compile(r"\b(article|entry|post|story)")
# Comment section headings in English, German, French and Spanish, such as "3 comments" or "Kommentare (3)".
COMMENTS_HEADING = re.compile(
    r"(\d+ (responses?|repl(y|ies))|(\d+ |reader )?(comments?|kommentare?|commentaires?|comentarios?))[\W\d]*",
    re.I,
)
BYLINE_CHARS = 80
# Body text must start within this many lines of a headline, which allows for lines such as a date and an author.
LEAD_LINES = 3


class ContentCandidates(NamedTuple):
    """The line ``numbers`` of non-boilerplate content, and the line number of its ``headline``."""

    numbers: list[int]
    headline: int | None


class _CommentThread(NamedTuple):
    """The ``start`` line of a group of similar sibling blocks, and the ``posts`` in it that have a byline."""

    start: int
    posts: list[Element]


def find_content_candidates(page: Outline) -> ContentCandidates:
    line_numbers = _find_non_boilerplate_lines(page)
    threads = list(_find_comment_threads(page))
    comment_blocks = page.within(post for thread in threads for post in thread.posts)
    non_comment_lines = [
        n for n in line_numbers if page.lines[n].block not in comment_blocks
    ]
    headline = _find_headline(page, line_numbers, non_comment_lines)
    prose_lines = [n for n in line_numbers if page.lines[n].is_prose]
    if headline is None:
        lead_line = max(
            set(prose_lines).intersection(non_comment_lines),
            key=lambda n: (page.lines[n].n_own_chars, -n),
            default=None,
        )
    else:
        lead_line = next((n for n in prose_lines if n > headline), None)
    if lead_line is None:
        return ContentCandidates(line_numbers, headline)

    body_end = _find_last_paragraph(page, prose_lines, lead_line)
    boilerplate = [
        post for thread in threads if thread.start > body_end for post in thread.posts
    ]
    article_blocks = page.within(page.tagged("article"))
    boilerplate += [
        post
        for post in page.tagged("article")
        if post.outer_block in article_blocks and page.spans[post][0] > body_end
    ]
    boilerplate += [
        block
        for block in _find_boilerplate_blocks(page, line_numbers)
        if not _span_contains_any(page.spans[block], headline, lead_line)
    ]
    excluded = page.within(boilerplate)
    comment_lines = set(_find_comment_section_lines(page, line_numbers, lead_line))
    return ContentCandidates(
        [
            n
            for n in line_numbers
            if page.lines[n].block not in excluded and n not in comment_lines
        ],
        headline,
    )


def _span_contains_any(span: range, *line_numbers: int | None) -> bool:
    return any(n is not None and n in span for n in line_numbers)


def _find_non_boilerplate_lines(page: Outline) -> list[int]:
    """Return line numbers not marked as boilerplate by tag, role or class, keeping headings in article headers."""
    flagged = {block for block in page.blocks if block.is_furniture}
    boilerplate = flagged - _find_article_wrappers(page, flagged)
    articles = (
        block
        for block in page.blocks
        if block.tag in LANDMARK_TAGS or ARTICLE_CLASS.search(block.classes)
    )
    headers = page.around(page.tagged("h1")) | {
        block for block in flagged if "header" in block.tag + block.classes
    }
    article_headers = headers & page.within(
        block for block in articles if block.tag != "body"
    )
    text_exclusions = page.within(boilerplate)
    heading_exclusions = page.within(boilerplate - article_headers)
    return [
        n
        for n, line in enumerate(page.lines)
        if line.block
        not in (heading_exclusions if line.is_heading else text_exclusions)
    ]


def _find_article_wrappers(page: Outline, flagged: set[Element]) -> set[Element]:
    """Return blocks wrapping the article landmark, or a headline and most of the text, even if flagged as boilerplate."""
    headline_ancestors, excluded = page.around(page.tagged("h1")), page.within(flagged)
    landmark_ancestors = page.around(
        [*page.tagged("main"), *headline_ancestors.intersection(page.tagged("article"))]
    )
    if excluded.issuperset(page.tagged("p", *HEADLINE_TAGS)):
        headline_ancestors |= page.around(page.tagged(*HEADLINE_TAGS)).intersection(
            page.tagged("div", "form")
        )
    page_span = range(len(page.lines))
    count_chars = page.total(lambda line: line.n_own_chars, page_span)
    spans = ((block, page.spans[block]) for block in headline_ancestors & flagged)
    return landmark_ancestors | {
        block
        for block, span in spans
        if len(span) > 1 and 2 * count_chars(span) > count_chars(page_span)
    }


def _find_comment_threads(page: Outline) -> Iterator[_CommentThread]:
    sibling_groups = defaultdict(list)
    for block in page.tagged("article", "div", "li"):
        sibling_groups[
            block.outer_block, block.tag, block.classes.partition(" ")[0]
        ].append(block)
    for siblings in sibling_groups.values():
        posts = [
            block
            for block in siblings
            if len(span := page.spans[block]) > 1 and _has_byline(page.lines, span)
        ]
        if len(posts) > 1:
            yield _CommentThread(page.spans[siblings[0]].start, posts)


def _has_byline(lines: list[Line], span: range) -> bool:
    """Return whether the span starts with a standalone author name, or starts or ends with a date or citation."""
    first, last = lines[span[0]], lines[span[-1]]
    is_bare_text = (
        first.block.tag in ("article", "div") and not first.block.is_furniture
    )
    is_standalone = (
        is_bare_text or first.block.tag in ("footer", "header") or first.is_link
    )
    bylines = [
        line
        for line, is_byline in ((first, is_standalone), (last, False))
        if is_byline or line.is_attributed
    ]
    return any(len(line.text) <= BYLINE_CHARS for line in bylines)


def _find_headline(
    page: Outline, line_numbers: list[int], non_comment_lines: list[int]
) -> int | None:
    """Find the best heading followed by prose, ranked by level then text length. Fall back to the first ``<h1>``."""
    count_chars = page.total(lambda line: line.n_own_chars, non_comment_lines)
    candidates, next_h1 = [], None
    for index, line_number in reversed(list(enumerate(line_numbers))):
        scope = heading = page.lines[line_number].block
        if heading.tag not in HEADLINE_TAGS or COMMENTS_HEADING.fullmatch(
            page.lines[line_number].text
        ):
            continue
        if following_prose := [
            n
            for n in line_numbers[index + 1 : index + 1 + LEAD_LINES]
            if page.lines[n].is_prose
        ]:
            while following_prose[0] not in page.spans[scope]:
                scope = scope.outer_block
            stop = min(page.spans[scope].stop, next_h1 or len(page.lines))
            candidates.append(
                (heading.tag, -count_chars(range(line_number, stop)), line_number)
            )
        if heading.tag == "h1":
            next_h1 = line_number
    return min(candidates)[-1] if candidates else next_h1


def _find_last_paragraph(page: Outline, prose_lines: list[int], lead_line: int) -> int:
    """Find the lead paragraph's last sibling paragraph. Comments follow it; steps and examples precede it."""
    lead_block = page.lines[lead_line].block
    blocks = (
        (line_number, page.lines[line_number].block) for line_number in prose_lines
    )
    return max(
        [
            lead_line,
            *(
                n
                for n, block in blocks
                if block.tag == "p" and block.outer_block is lead_block.outer_block
            ),
        ]
    )


def _find_boilerplate_blocks(
    page: Outline, line_numbers: list[int]
) -> Iterator[Element]:
    """Yield link-dense blocks (ads, link lists) and calls to action (a form control with at most one prose line)."""
    link_surplus = page.total(
        lambda line: line.n_linked_chars - line.n_own_chars, line_numbers
    )
    count_prose_lines = page.total(lambda line: line.is_prose, line_numbers)
    count_paragraphs = page.total(
        lambda line: line.is_prose and line.block.tag == "p", line_numbers
    )
    code_containers = page.around(page.tagged("pre"))
    for block in page.tagged("div", "section"):
        span = page.spans[block]
        is_call_to_action = (
            block.has_control
            and count_prose_lines(span) <= 1
            and block not in code_containers
        )
        if is_call_to_action or (
            link_surplus(span) >= 0 and not count_paragraphs(span)
        ):
            yield block


def _find_comment_section_lines(
    page: Outline, line_numbers: list[int], lead_line: int
) -> Iterator[int]:
    """Yield line numbers from a comments heading to the end of its parent block or the next equal or higher heading."""
    section_end, heading_tag = 0, ""
    for line_number in line_numbers:
        line = page.lines[line_number]
        if line.is_heading and line_number > lead_line:
            if COMMENTS_HEADING.fullmatch(line.text):
                section_end = page.spans[line.block.outer_block].stop
                heading_tag = line.block.tag
            elif line.block.tag <= heading_tag:
                section_end = 0
        if line_number < section_end:
            yield line_number
