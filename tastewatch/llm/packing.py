"""Bin packing of documents into as few training sequences as possible, without splitting any that fit in one.

Spark splits documents into pieces and counts them by length. The packing plan is computed from that histogram, which
has one entry per length regardless of corpus size (:mod:`~tastewatch.llm.kernels.cutting_stock`). Spark then assigns
row numbers to the pieces of each length, across as many tasks as needed, and each number maps to a slot in the plan.

Every row is packed, including duplicates and rows with a null ``doc_id``. Null text is encoded as just the EOS token.
Other document columns are ignored, and empty input produces no sequences.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.llm.documents import doc_id, select_keyed_text
from tastewatch.llm.kernels.cutting_stock import plan_bins
from tastewatch.llm.kernels.pieces import cut_pieces
from tastewatch.llm.kernels.strings import lengths_to_offsets
from tastewatch.llm.tokenizer import TokenizerFile
from tastewatch.operators.ordered import with_global_row_number
from tastewatch.workspace import materialize

SLOT_COLUMNS = (
    "length",
    "first_number",
    "n_pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` into ``(doc_id, piece, start, length, ids)`` rows, with ``ids`` as little-endian uint32.

    Only documents longer than ``capacity`` tokens are split. The first piece holds any remainder; the rest are full.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    split_batches = partial(
        cut_pieces, tokenizer.broadcast(docs.sparkSession), capacity
    )
    pieces = (
        select_keyed_text(docs)
        .select("id", "text")
        .mapInArrow(
            split_batches, "id long, piece int, start long, length long, ids binary"
        )
    )
    return pieces.select(doc_id(), "piece", "start", "length", "ids")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 with no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    """
    rows = materialize(
        pieces.select(
            "length",
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("n"),
        )
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in rows.groupBy(valid_length).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    slots = F.broadcast(pieces.sparkSession.createDataFrame(_plan_slots(length_counts)))
    slot_index = F.col("number") - F.col("first_number")
    # Order by hash so that each sequence mixes documents from across the corpus. ``n`` breaks ties between duplicates.
    numbered_pieces = with_global_row_number(
        rows, ["length", F.xxhash64("row.doc_id", "row.piece"), "n"], "number"
    )
    assigned_pieces = numbered_pieces.join(slots, "length").filter(
        (slot_index >= 0) & (slot_index < F.col("n_pieces"))
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("first_sequence + (number - first_number) div copies")
    )
    row = row.withField(
        "offset", F.col("first_offset") + slot_index % F.col("copies") * F.col("length")
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: the concatenated tokens and each piece's document and offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _plan_slots(length_counts: np.ndarray) -> pa.Table:
    """Build the packing plan: one row per bin configuration and length, with its assigned range of piece numbers."""
    next_number = lengths_to_offsets(length_counts) + 1
    first_sequence = 0
    slots = []
    for configuration, n_sequences in sorted(
        plan_bins(length_counts).items(), reverse=True
    ):
        offset = 0
        for length, pieces_per_sequence in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_number[length],
                    n_sequences * pieces_per_sequence,
                    pieces_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_number[length] += n_sequences * pieces_per_sequence
            offset += length * pieces_per_sequence
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
