"""Compress sorted documents into shards and decompress shards back into token ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tastewatch.kernels.arrays import flatten_lists
from tastewatch.llm.kernels.encoding import Encoder, pack_token_ids
from tastewatch.llm.kernels.grammar import Grammar
from tastewatch.llm.kernels.strings import lengths_to_offsets, split_text_batches


def compress(
    encoder: Broadcast[Encoder], n_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one shard row per roughly ``n_bytes`` of text. ``start`` is its token offset within the partition."""
    start = 0
    for docs in split_text_batches(batches, n_bytes):
        ids, offsets = encoder.value.encode(docs["text"])
        doc_ids = docs["id"].to_numpy()
        shard = {
            "start": start,
            "n_tokens": len(ids),
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
        }
        shard |= {
            "doc_ids": doc_ids,
            "doc_lengths": np.diff(offsets),
            "grammar": Grammar.of(ids).to_bytes(),
        }
        yield pa.RecordBatch.from_pylist([shard])
        start += len(ids)


def _shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, Grammar]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1), batch["start"][row].as_py(), Grammar.from_bytes(
                batch["grammar"][row].as_py()
            )


def expand_documents(
    first_id: int, last_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, start, n_tokens, ids)`` for the documents from ``first_id`` to ``last_id``, inclusive."""
    for shard, start, grammar in _shards(batches):
        doc_ids = flatten_lists(shard["doc_ids"])
        first = np.searchsorted(doc_ids, first_id)
        stop = np.searchsorted(doc_ids, last_id, "right")
        offsets = lengths_to_offsets(flatten_lists(shard["doc_lengths"]))[
            first : stop + 1
        ]
        ids = pack_token_ids(
            grammar.extract(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        columns = {
            "id": doc_ids[first:stop],
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch({**columns, "ids": ids})


def expand_range(
    first: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(start, ids)`` for each shard's overlap with the token range ``[first, stop)``."""
    for _, start, grammar in _shards(batches):
        ids = grammar.extract(max(first - start, 0), min(stop - start, len(grammar)))
        yield pa.record_batch(
            {
                "start": [max(first, start)],
                "ids": pack_token_ids(ids, np.array([0, len(ids)])),
            }
        )
