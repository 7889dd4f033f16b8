"""Random-access storage for a tokenized corpus, sorted by ascending ``doc_id`` and compressed with Re-Pair.

The directory contains Parquet files with one row per shard: its document ids and lengths, and its grammar in the binary
format of :class:`~tastewatch.llm.kernels.grammar.Grammar`. ``_parts.json`` records each partition's starting token
offset. It is written last and acts as a commit marker: without it the output is incomplete.

Every row is written, including duplicates. Null text is encoded as just the EOS token, null ``doc_id`` values sort
last, and rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty input
produces no shards.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from functools import partial
from itertools import accumulate
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.functions.columns import long_array
from tastewatch.llm.documents import DOC_KEY_COLUMNS, MAX_DOC_ID, doc_id, with_doc_key
from tastewatch.llm.kernels.shards import compress, expand_documents, expand_range
from tastewatch.llm.steps import prompt_shuffle_cleanup
from tastewatch.llm.tokenizer import TokenizerFile
from tastewatch.sources.folder import Folder

PART_INDEX_FILE = "_parts.json"
SHARD_SCHEMA = """start long, n_tokens long, first_id long, last_id long,
                  doc_ids array<long>, doc_lengths array<long>, grammar binary"""
# Row group size determines both reader memory usage and the granularity of data skipping.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class TokenFiles:
    """Reader and writer for a directory of token files. Reads return ``ids`` as little-endian uint32."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self._folder = Folder(spark, path)

    def write(
        self, docs: DataFrame, tokenizer: TokenizerFile, shard_bytes: int = 2 * 2**20
    ) -> None:
        """Write ``docs`` with one grammar per roughly ``shard_bytes`` of text. The directory must not already exist."""
        # Spread duplicate rows by their source partition id, which is stable across task retries.
        keyed_docs = with_doc_key(docs).select(
            *DOC_KEY_COLUMNS, "text", F.spark_partition_id().alias("origin")
        )
        sorted_docs = (
            keyed_docs.repartitionByRange(*DOC_KEY_COLUMNS, "origin")
            .sortWithinPartitions(*DOC_KEY_COLUMNS)
            .select("id", "text")
        )
        shards = sorted_docs.mapInArrow(
            partial(compress, tokenizer.broadcast(self.spark), shard_bytes),
            SHARD_SCHEMA,
        )
        shards = shards.withColumn("part", F.spark_partition_id())
        with prompt_shuffle_cleanup(self.spark):
            shards.write.options(**PARQUET_OPTIONS).parquet(self._folder.path)
        token_counts = dict(
            self._stored().groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        partition_offsets = accumulate(
            (
                token_counts.get(partition_id, 0)
                for partition_id in range(max(token_counts, default=0) + 1)
            ),
            initial=0,
        )
        self._folder.publish_text(PART_INDEX_FILE, json.dumps(list(partition_offsets)))

    def n_tokens(self) -> int:
        return self._part_starts()[-1]

    def documents(
        self, first_id: int = -MAX_DOC_ID - 1, last_id: int = MAX_DOC_ID
    ) -> DataFrame:
        """Read ``(doc_id, start, n_tokens, ids)`` for documents in an inclusive id range, or all by default."""
        shards = self._shards().filter(
            (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
        )
        schema = "id long, start long, n_tokens long, ids binary"
        decompressed = shards.mapInArrow(
            partial(expand_documents, first_id, last_id), schema
        )
        return decompressed.select(doc_id(), "start", "n_tokens", "ids")

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at positions ``[start, stop)``, as one ``(start, ids)`` row per overlapping shard."""
        partition_offsets = self._part_starts()
        partition_filter = F.col("part").between(
            bisect_right(partition_offsets, start) - 1,
            bisect_right(partition_offsets, stop) - 1,
        )
        overlap = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - F.greatest(
            "start", F.lit(start)
        )
        shards = (
            self._shards()
            .filter(partition_filter & (overlap > 0))
            .select("start", "grammar")
        )
        return shards.mapInArrow(
            partial(expand_range, start, stop), "start long, ids binary"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(
            self._folder.path
        )

    def _part_starts(self) -> list[int]:
        if PART_INDEX_FILE not in self._folder.names():
            raise FileNotFoundError(
                f"{self._folder.path} holds no complete token files"
            )
        return json.loads(self._folder.read_text(PART_INDEX_FILE))

    def _shards(self) -> DataFrame:
        partition_offset = long_array(self._part_starts())[F.col("part")]
        return self._stored().withColumn("start", F.col("start") + partition_offset)
