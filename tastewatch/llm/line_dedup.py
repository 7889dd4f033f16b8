"""Corpus-wide deduplication of multi-line passages using overlapping chunks. Uses only Spark SQL functions.

Chunks are sliding windows that start at every line, so a passage yields the same chunks regardless of its context.
Hashes identify candidate duplicates. A chunk's lines are removed if a byte-identical chunk occurs earlier, ordered by
``doc_id`` and then by line. A repeated passage is thus removed in full, and the first occurrence of every line is kept.

Blank lines are attached to the preceding line. A chunk's trailing blank lines and final line break are ignored in
comparisons. A single line is never removed on its own. See :mod:`tastewatch.llm.documents` for edge-case rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.columns import evaluate_once
from tastewatch.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_id,
    index_range,
    select_keyed_text,
)
from tastewatch.llm.steps import stored
from tastewatch.operators.skew import skew_join
from tastewatch.workspace import materialize

BREAK_BEFORE_TEXT = r"\n(?=[^\S\n]*\S)"


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking configuration. ``min_lines`` is the chunk size, and hence the minimum length of a removed passage."""

    min_lines: int = 2

    def __post_init__(self) -> None:
        if self.min_lines < 2:
            raise ValueError("a chunk has at least 2 lines")


def repeated_chunk_report(
    docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return ``(doc_id, text, n_chunks_removed, n_chars_removed)`` for every row, with ``text`` deduplicated.

    Overlapping or adjacent removed chunks count as one.
    """
    return _remove_repeated_spans(docs, chunking).select(
        doc_id(),
        F.col("kept").alias("text"),
        F.zeroifnull(F.array_size("spans")).alias("n_chunks_removed"),
        F.zeroifnull(F.length("row.text") - F.length("kept")).alias("n_chars_removed"),
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove duplicate chunks from ``docs`` and drop documents that become blank as a result. Null text stays null."""
    deduplicated = _remove_repeated_spans(docs, chunking).filter(
        F.col("spans").isNull() | F.col("kept").rlike(r"\S")
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("kept")).alias("row")
    ).select("row.*")


def chunks(docs: DataFrame, chunking: ChunkSettings = ChunkSettings()) -> DataFrame:
    """Return one row per chunk with the document key, the ``start`` line index and the ``chunk`` text."""
    return (
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, evaluate_once(_split_lines("text")).alias("lines"))
        .select(
            *DOC_KEY_COLUMNS,
            _explode_chunks(
                index_range(F.size("lines") - (chunking.min_lines - 1)), chunking
            ),
        )
        # Leading blank lines have no preceding line to attach to, and do not start a chunk.
        .filter((F.col("start") > 0) | F.col("chunk").rlike(r"\A[^\S\n]*\S"))
    )


def _split_lines(text: str) -> Column:
    return F.split(text, BREAK_BEFORE_TEXT)


def _explode_chunks(starts: Column | str, chunking: ChunkSettings) -> Column:
    def build_chunk(start: Column) -> Column:
        *lines, last_line = (
            F.get("lines", start + offset) for offset in range(chunking.min_lines)
        )
        trimmed_last_line = F.rtrim(F.substring_index(last_line, "\n", 1), F.lit("\r"))
        return F.struct(
            start.alias("start"),
            F.concat_ws("\n", *lines, trimmed_last_line).alias("chunk"),
        )

    return F.inline(F.transform(starts, build_chunk))


def _collect_starts_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def _merge_chunk_spans(chunk_starts: DataFrame, chunking: ChunkSettings) -> DataFrame:
    """Merge the chunks at each document's ``starts`` into maximal line ``spans`` of (``start``, ``stop``)."""

    def find_boundary_starts(direction: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get("starts", index + direction) - start) > chunking.min_lines,
                F.lit(True),
            )

        return F.filter("starts", is_boundary)

    def build_span(first_start: Column, last_start: Column) -> Column:
        return F.struct(
            first_start.alias("start"), (last_start + chunking.min_lines).alias("stop")
        )

    return chunk_starts.select(
        *DOC_KEY_COLUMNS,
        F.zip_with(find_boundary_starts(-1), find_boundary_starts(1), build_span).alias(
            "spans"
        ),
    )


@stored
def _suspect_starts(docs: DataFrame, chunking: ChunkSettings) -> DataFrame:
    """Return, per document, the start lines of chunks whose hash is not unique. Shuffles hashes rather than text."""
    chunk_hashes = materialize(
        chunks(docs, chunking).select(
            *DOC_KEY_COLUMNS, "start", F.xxhash64("chunk").alias("hash")
        )
    )
    duplicate_hashes = materialize(
        chunk_hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return _collect_starts_by_document(
        skew_join(chunk_hashes, (duplicate_hashes, "hash"), how="left_semi")
    )


@stored
def _repeated_spans(docs: DataFrame, chunking: ChunkSettings) -> DataFrame:
    """Return, per document, the line spans covered by chunks that exactly match an earlier chunk."""
    candidate_docs = join_on_doc_key(
        docs, _suspect_starts(docs, chunking), "inner"
    ).withColumn("lines", evaluate_once(_split_lines("text")))
    candidate_chunks = materialize(
        candidate_docs.select(*DOC_KEY_COLUMNS, _explode_chunks("starts", chunking))
    )
    position = F.struct(*DOC_KEY_COLUMNS, "start")
    first_occurrences = materialize(
        candidate_chunks.groupBy("chunk").agg(F.min(position).alias("first"))
    )
    duplicates = skew_join(
        candidate_chunks, (first_occurrences, "chunk"), how="inner"
    ).filter(position != F.col("first"))
    return _merge_chunk_spans(_collect_starts_by_document(duplicates), chunking)


def _remove_repeated_spans(docs: DataFrame, chunking: ChunkSettings) -> DataFrame:
    """Return every ``row`` with its removed ``spans`` (null if none) and the remaining text in ``kept``."""

    def get_lines_before_span(span_index: Column) -> Column:
        start = F.zeroifnull(F.get("spans", span_index - 1)["stop"])
        return F.slice(
            "lines",
            start + 1,
            F.coalesce(F.get("spans", span_index)["start"], F.size("lines")) - start,
        )

    has_duplicates = F.col("spans").isNotNull()
    remaining_text = F.array_join(
        F.flatten(F.transform(index_range(F.size("spans") + 1), get_lines_before_span)),
        "\n",
    )
    return (
        join_on_doc_key(docs, _repeated_spans(docs, chunking))
        .withColumn(
            "lines", evaluate_once(F.when(has_duplicates, _split_lines("row.text")))
        )
        .withColumn(
            "kept", F.when(has_duplicates, remaining_text).otherwise(F.col("row.text"))
        )
    )
