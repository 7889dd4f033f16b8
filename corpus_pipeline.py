"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

The tables directory contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.llm.decontamination import drop_contaminated
from tastewatch.llm.line_dedup import drop_repeated_chunks
from tastewatch.llm.queries import packing_manifest
from tastewatch.llm.simhash import drop_near_duplicates
from tastewatch.llm.steps import stored
from tastewatch.llm.toxicity import drop_toxic, train_chain
from tastewatch.session import build_session
from tastewatch.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic."""
    return drop_toxic(
        docs,
        train_chain(
            load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and drop any documents left empty."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    return _stage_output(
        load_table(spark, sf_dir, "documents"), sf_dir, len(STAGES) - 1
    )


@stored
def _stage_output(documents: DataFrame, sf_dir: str, number: int) -> DataFrame:
    """Materialize a stage as Parquet in the shared directory, then delete its intermediate input."""
    _, stage = STAGES[number]
    return stage(
        documents.sparkSession,
        _stage_output(documents, sf_dir, number - 1) if number else documents,
        sf_dir,
    )


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the pieces and their places")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
