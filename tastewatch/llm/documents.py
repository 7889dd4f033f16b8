"""Shared helpers for document operators: building document keys and joining results back to the input rows.

Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* A document is keyed by ``doc_id`` and text together. Duplicate rows count as one document and get the same result;
  rows with the same id but different text are evaluated separately.
* A null ``doc_id`` stays null in results and sorts last.
* Other columns may have any name. Reports omit them and filters pass them through.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.workspace import get_default_parallelism, estimate_size_bytes

DOC_KEY_COLUMNS = ("id", "digest")
MAX_DOC_ID = 2**63 - 1
# Input in this size range underuses the cores when stored in only a few files, and is cheap to repartition.
REPARTITION_BYTES_RANGE = range(2**20, 2**27)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return non-null ``DOC_KEY_COLUMNS`` and ``text``, plus the original columns in the struct ``row``."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64("text").alias("digest"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").alias("row"),
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and ``text``, repartitioning small input ahead of an expensive transformation."""
    return with_doc_key(repartition_small_input(docs)).drop("row")


def doc_id() -> Column:
    """Recover the original, nullable ``doc_id`` from the document key."""
    return F.nullif(F.col("id"), F.lit(MAX_DOC_ID)).alias("doc_id")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is read from a few small files."""
    parallelism = get_default_parallelism(df.sparkSession)
    if (
        estimate_size_bytes(df) in REPARTITION_BYTES_RANGE
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Key ``docs`` using :func:`with_doc_key` and join them to ``results``, which has one row per key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return with_doc_key(docs).join(
        results.hint("shuffle_hash"), list(DOC_KEY_COLUMNS), how
    )


def split_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def words_at(words: Column | str, position: Column, width: int) -> list[Column]:
    """Return ``width`` words starting at ``position``, with nulls past the end of the array."""
    return [F.get(words, position + offset) for offset in range(width)]


def index_range(n: Column) -> Column:
    """Return the array of indices 0 to ``n - 1``, or an empty array if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array())
