"""Predefined queries that run each operator with default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.llm.decontamination import contamination_report
from tastewatch.llm.html_text import extract_main_text
from tastewatch.llm.licenses import license_report, train_license_model
from tastewatch.llm.line_dedup import repeated_chunk_report
from tastewatch.llm.neighbours import nearest_neighbours
from tastewatch.llm.packing import split_into_pieces, pack_pieces
from tastewatch.llm.simhash import near_duplicate_groups
from tastewatch.llm.suffix_dedup import drop_repeated_substrings
from tastewatch.llm.token_files import TokenFiles
from tastewatch.llm.tokenizer import TokenizerFile
from tastewatch.llm.toxicity import toxicity_report, train_chain
from tastewatch.sources.tables import load_table
from tastewatch.workspace import create_scratch_folder

EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return contamination_report(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probability of each abuse category."""
    docs = load_table(spark, sf_dir, "documents")
    return toxicity_report(docs, train_chain(docs, load_table(spark, sf_dir, "labels")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        load_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each document by the licence family it declares."""
    docs = load_table(spark, sf_dir, "documents")
    return license_report(docs, train_license_model(docs))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(load_table(spark, sf_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the pieces of ``docs`` with their sequence positions, replacing token ids with a CRC32 checksum."""
    pieces = split_into_pieces(
        docs, TokenizerFile.named(PACKING_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a SHA-256 digest of the remaining bytes."""
    return drop_repeated_substrings(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans.size", F.lit(0).cast("long"), lambda acc, size: acc + size
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each document's position, length and checksum."""
    files = TokenFiles(spark, f"{create_scratch_folder(spark, 'tokens')}/files")
    files.write(
        load_table(spark, sf_dir, "documents"),
        TokenizerFile.named(FILE_TOKENIZER, EOS_TOKEN_ID),
    )
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the multi-line passages that occur earlier in the corpus."""
    return repeated_chunk_report(load_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = load_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, N_NEIGHBOURS
    )
