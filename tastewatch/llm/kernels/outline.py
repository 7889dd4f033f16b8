"""Index from a page's block elements to their line ranges. All queries run in time linear in the page size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import accumulate

from tastewatch.llm.kernels.markup import Element, Line, LineReader


class Outline:
    """Block tree of a page: its ``lines``, its non-empty ``blocks``, and each block's line range and children."""

    def __init__(self, html: str):
        reader = LineReader(html)
        self.lines = reader.lines
        self.spans: dict[Element, range] = {}
        for index, line in enumerate(self.lines):
            self._widen(line.block, range(index, index + 1))
        for block in reversed(reader.blocks[1:]):
            block.outer_block.has_control |= block.has_control
            if block in self.spans:
                self._widen(block.outer_block, self.spans[block])
        self.blocks = [block for block in reader.blocks if block in self.spans]
        self.children: dict[Element | None, list[Element]] = defaultdict(list)
        for block in self.blocks:
            self.children[block.outer_block].append(block)

    def tagged(self, *tags: str) -> list[Element]:
        return [block for block in self.blocks if block.tag in tags]

    def within(self, selected: Iterable[Element]) -> set[Element]:
        """Return the ``selected`` blocks and all their descendants."""
        blocks = set(selected)
        for block in self.blocks if blocks else ():
            if block.outer_block in blocks:
                blocks.add(block)
        return blocks

    def around(self, selected: Iterable[Element]) -> set[Element]:
        """Return all ancestors of the ``selected`` blocks."""
        ancestors = set()
        for block in selected:
            while (block := block.outer_block) is not None and block not in ancestors:
                ancestors.add(block)
        return ancestors

    def total(
        self, metric: Callable[[Line], int], line_indices: Iterable[int]
    ) -> Callable[[range], int]:
        """Return a function that sums ``metric`` over a line range, counting only lines in ``line_indices``."""
        line_values = [0] * len(self.lines)
        for index in line_indices:
            line_values[index] = metric(self.lines[index])
        prefix_sums = list(accumulate(line_values, initial=0))
        return lambda span: prefix_sums[span.stop] - prefix_sums[span.start]

    def _widen(self, block: Element, lines: range) -> None:
        current = self.spans.get(block, lines)
        self.spans[block] = range(
            min(current.start, lines.start), max(current.stop, lines.stop)
        )
