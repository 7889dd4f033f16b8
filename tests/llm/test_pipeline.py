"""Test the pipeline stages on a synthetic corpus with a case for each, and the built-in queries on the sample tables."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tastewatch.llm import queries
from tastewatch.llm.__main__ import main
from tastewatch.llm.steps import SHUFFLE_CLEANUP_SETTING, stored
from tastewatch.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.shop import create_df
from tests.test_recovery import simulate_shuffle_and_cache_loss

RANDOM = Random(11)
ITEM = generate_text(RANDOM, 30)
LONG = generate_text(RANDOM, 2_000)
PASSAGE = "\n".join(generate_text(RANDOM, 8) for _ in range(30))
CLEAN_DOCS = {
    n: f"{generate_text(RANDOM, 50)}\n{generate_text(RANDOM, 50)}" for n in range(100)
}
TOXIC_DOCS = {n: f"idiot {generate_text(RANDOM, 50)} scum" for n in range(100, 130)}
SHARED_PASSAGE_DOCS = {
    n: f"{generate_text(RANDOM, 300)}\n{PASSAGE}" for n in (200, 201)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    202: CLEAN_DOCS[0],
    300: LONG,
    301: f"{LONG} more",
    400: f"{generate_text(RANDOM, 90)} {ITEM}",
}
ROWS = [
    *(
        CLEAN_DOCS | TOXIC_DOCS | SHARED_PASSAGE_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS
    ).items(),
    *make_edge_case_documents(n_long_words=3_000),
]


def write_tables(spark, dataset_dir, rows):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    tables = {
        "documents": create_df(
            spark,
            doc_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": create_df(
            spark,
            [(n, int(n in TOXIC_DOCS)) for n in range(120)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_df(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(spark, tmp_path):
    dataset_dir = write_tables(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, dataset_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = {
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        }
        docs_df = filtered_df
    assert dropped_ids_by_stage == {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": {202, None},
        "simhash_near_dedup": {301, 901, 902, 910, None},
        "decontamination": {400},
    }
    first, second = docs_df.filter("doc_id IN (200, 201)").orderBy("doc_id").collect()
    assert (
        first.text == SHARED_PASSAGE_DOCS[200]
        and second.n_chars
        == len(second.text)
        < len(SHARED_PASSAGE_DOCS[201]) - len(PASSAGE) / 2
    )

    packed_df = corpus_pipeline.run(spark, dataset_dir)
    simulate_shuffle_and_cache_loss(spark)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["embedding_neighbours", str(data_dir / "sf0.001"), str(tmp_path / "out")])
    query_vectors_df = spark.read.parquet(
        str(data_dir / "sf0.001" / "embeddings.parquet")
    ).filter("vec_id % 20 = 0")
    neighbour_counts_df = (
        spark.read.parquet(str(tmp_path / "out")).groupBy("query_id").count()
    )
    assert_same_rows(neighbour_counts_df, query_vectors_df.selectExpr("vec_id", "20"))


def test_stored_step_deletes_intermediate_files_and_restores_config(spark):
    intermediate_files = []

    @stored
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


@pytest.mark.parametrize(
    ("query", "columns", "counted", "table"),
    [
        (
            queries.page_texts,
            "page_id:bigint,url:string,text:string,n_chars:bigint",
            "n_chars > 0",
            "pages",
        ),
        (
            queries.simhash_groups,
            "doc_id:bigint,fingerprint:string,component_id:bigint",
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
            "documents",
        ),
        (
            queries.packed_pieces,
            "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
            "piece = 0 AND offset + length <= 1024",
            "documents",
        ),
        (
            queries.repeated_substrings,
            "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
            "n_removed BETWEEN 50 * n_spans AND n_bytes AND (kept_sha256 = sha2('', 256)) = (n_removed = n_bytes)",
            "documents",
        ),
        (
            queries.token_file_index,
            "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
            "n_tokens > 0 AND ids_crc32 >= 0",
            "documents",
        ),
    ],
    ids=["pages", "simhash", "packing", "substrings", "token files"],
)
def test_digest_queries_match_schema_and_cover_all_input_rows(
    spark, data_dir, query, columns, counted, table
):
    dataset_dir = data_dir / "sf0.001"
    result = query(spark, str(dataset_dir))
    assert result.schema.simpleString() == f"struct<{columns}>"
    assert (
        result.filter(counted).count()
        == spark.read.parquet(f"{dataset_dir}/{table}.parquet").count()
    )
