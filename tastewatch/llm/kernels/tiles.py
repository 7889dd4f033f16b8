"""Split texts into tiles so that identical byte windows always fall into tiles with the same anchor.

A window's anchor is a substring of just over half its length, selected using only the window's own bytes. Adjacent
windows usually share an anchor, and such a run of windows is a tile. Anchors are selected with the mod-minimizer (Groot
Koerkamp and Pibiri, 2024), which produces long tiles even with anchors long enough to make chance matches rare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastewatch.kernels.arrays import expand_ranges, list_lengths, values
from tastewatch.llm.kernels.strings import (
    to_binary_column,
    lengths_to_offsets,
    split_text_batches,
    to_utf8_buffers,
)

# Small enough for the working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**16
MAX_BATCH_BYTES = 2**19
SEED_BYTES = 5
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_tiles(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, digest, anchor, start, size)`` for each tile of every ``text``. ``anchor`` is a hash."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        data, offsets = to_utf8_buffers(docs["text"])
        block_starts = range(0, len(data) - window + 1, BLOCK_BYTES)
        if block_tiles := [
            _tile_block(data, offsets, block_start, window)
            for block_start in block_starts
        ]:
            doc, anchor, start, size = map(np.concatenate, zip(*block_tiles))
            columns = {
                "anchor": anchor.view(np.int64),
                "start": start.astype(np.int32),
                "size": size.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    "id": docs["id"].take(doc),
                    "digest": docs["digest"].take(doc),
                    **columns,
                }
            )


def _tile_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return each tile's document, anchor, start and size for the ``BLOCK_BYTES`` windows from ``block_start``."""
    block = data[block_start : block_start + BLOCK_BYTES + window - 1]
    u64_view = np.ndarray(
        len(block), "<u8", np.concatenate([block, np.zeros(8, np.uint8)]), strides=(1,)
    )
    seed_bytes = min(SEED_BYTES, window)
    n_seeds = window - seed_bytes + 1
    n_choices = max(1, n_seeds // 2)
    seeds = (
        _keep_leading_bytes(u64_view[: len(block) - seed_bytes + 1], seed_bytes)
        * ODD_MULTIPLIER
    )
    position = np.arange(len(block) - window + 1, dtype=np.uint32)
    anchor_pos = position + (_sliding_argmin(seeds, n_seeds) - position) % np.uint32(
        n_choices
    )

    is_tile_start = np.concatenate([[True], anchor_pos[1:] != anchor_pos[:-1]])
    boundaries = np.concatenate([offsets, offsets - window + 1]) - block_start
    is_tile_start[boundaries[(boundaries >= 0) & (boundaries < len(position))]] = True
    start = np.flatnonzero(is_tile_start)
    size = np.diff(start, append=len(position)) + window - 1
    doc = np.searchsorted(offsets, block_start + start, side="right") - 1
    within_doc = block_start + start + size <= offsets[doc + 1]
    doc = doc[within_doc]
    start = start[within_doc]
    size = size[within_doc]
    return (
        doc,
        _hash_at(u64_view, anchor_pos[start], window - n_choices + 1),
        block_start + start - offsets[doc],
        size,
    )


def _keep_leading_bytes(u64_values: np.ndarray, n_bytes: int) -> np.ndarray:
    return u64_values & np.uint64(256 ** min(n_bytes, 8) - 1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _hash_at(u64_view: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = (
            hashes ^ _keep_leading_bytes(u64_view[starts + offset], n_bytes - offset)
        ) * ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def cut_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, digest, tile, bytes)`` for each of a document's ``tiles``, sliced by ``start`` and ``size``."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        data, offsets = to_utf8_buffers(docs["text"])
        doc, tiles, start, size = _flatten_ranges(docs["tiles"], offsets)
        content = to_binary_column(
            data[expand_ranges(start, size)], lengths_to_offsets(size)
        )
        keys = {name: docs[name].take(doc) for name in ("id", "digest")}
        yield pa.record_batch({**keys, "tile": tiles, "bytes": content})


def _flatten_ranges(
    ranges: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Flatten ``ranges`` into document indices, range structs, offsets into the concatenated texts, and sizes."""
    doc = np.repeat(np.arange(len(ranges)), list_lengths(ranges))
    flat = pc.list_flatten(ranges)
    return (
        doc,
        flat,
        offsets[doc] + values(flat.field("start")),
        values(flat.field("size")).astype(np.int64),
    )


def remove_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each document's ``ranges`` and yield ``(id, n_bytes, spans, kept)``.

    ``spans`` holds the ranges after merging overlapping and adjacent ones, and ``kept`` holds the remaining bytes.
    """
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        data, offsets = to_utf8_buffers(docs["text"])
        doc, _, start, size = _flatten_ranges(docs["ranges"], offsets)
        order = np.argsort(start)
        start, max_stop = start[order], np.maximum.accumulate((start + size)[order])
        is_new_span = (np.diff(doc, prepend=-1) > 0) | (start > np.roll(max_stop, 1))
        doc, start, size = (
            doc[is_new_span],
            start[is_new_span],
            max_stop[np.roll(is_new_span, -1)] - start[is_new_span],
        )

        first_span = np.searchsorted(doc, np.arange(len(offsets))).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [start - offsets[doc], size], ["start", "size"]
        )
        kept = to_binary_column(
            np.delete(data, expand_ranges(start, size)),
            offsets - lengths_to_offsets(size)[first_span],
        )
        columns = {
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(first_span, spans),
            "kept": kept,
        }
        yield pa.record_batch({"id": docs["id"], **columns})
