"""Split tokenized documents into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tastewatch.kernels.arrays import index_within_run
from tastewatch.llm.kernels.encoding import Encoder, pack_token_ids
from tastewatch.llm.kernels.strings import split_text_batches

MAX_BATCH_BYTES = 2 * 2**20


def cut_pieces(
    encoder: Broadcast[Encoder], capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, piece, start, length, ids)``. Only a document's first piece can be shorter than ``capacity``."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        ids, offsets = encoder.value.encode(docs["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc = np.repeat(np.arange(docs.num_rows), n_pieces)
        piece = index_within_run(doc)
        stop = n_tokens[doc] - (n_pieces[doc] - 1 - piece) * capacity
        start = np.maximum(stop - capacity, 0)
        columns = {
            "id": docs["id"].take(doc),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": stop - start,
        }
        yield pa.record_batch(
            {**columns, "ids": pack_token_ids(ids, np.append(0, offsets[doc] + stop))}
        )
