from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tastewatch.llm.kernels import encoding
from tastewatch.llm.kernels.encoding import Encoder
from tastewatch.llm.kernels.grammar import MIN_OCCURRENCES, Grammar
from tastewatch.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from tastewatch.llm.token_files import TokenFiles
from tastewatch.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    make_edge_case_documents,
    generate_text,
    rank_of,
    tokenize_texts,
)

FRAGMENTS = [
    *"aZs'.,1!é Σİ漢\U0001f33f́​\x00\x1c",
    *" \n\n\r\t\x85\xa0 　",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


@pytest.fixture(scope="module", params=["bytes", "words", "prefixed"])
def tokenizer(request):
    name = FILE_TOKENIZER if request.param == "words" else PACKING_TOKENIZER
    reference_tokenizer = Tokenizer.from_file(str(TokenizerFile.named(name, 2).path))
    if request.param == "prefixed":
        reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "REMEMBERED_BYTES", 2_000)
        yield reference_tokenizer, Encoder(reference_tokenizer.to_str(), 2)


@settings(deadline=None, max_examples=300)
@given(texts=EDGE_CASE_TEXTS)
def test_cached_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    reference_tokenizer, encoder = tokenizer
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize("change", [None, "added word", "replaced word"])
def test_lowercase_words_use_fast_path_unless_ids_could_change(
    name, change, monkeypatch
):
    reference_tokenizer = Tokenizer.from_file(str(TokenizerFile.named(name, 2).path))
    if change == "added word":
        reference_tokenizer.add_tokens(["zorb"])
    elif change == "replaced word":
        reference_tokenizer.normalizer = normalizers.Replace("zorb", "ball")
    else:
        monkeypatch.setattr(Encoder, "_tokenize_together", None)
    rng = Random(1)
    text = " zorbing" + "".join(
        " " + "".join(rng.choices("aeioustrdlmvq", k=1 + n % 40)) for n in range(2_000)
    )
    ids, _ = Encoder(reference_tokenizer.to_str(), 2).encode(pa.array([text]))
    assert ids.tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=9), st.integers(1, 12)
        )
    ),
    st.data(),
)
def test_grammar_replaces_all_frequent_pairs_and_round_trips_any_range(phrases, data):
    ids = [token for phrase, n_repeats in phrases for token in phrase * n_repeats]
    grammar = Grammar.from_bytes(Grammar.of(np.array(ids, np.uint32)).to_bytes())
    assert max(Counter(pairwise(grammar.symbols)).values(), default=0) < MIN_OCCURRENCES
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(grammar)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_grammar_stores_repeated_passage_once():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 1_000), 200)
    grammar = Grammar.of(ids)
    assert len(grammar.to_bytes()) < len(ids) / 20 and grammar.lengths.max() >= 1_000


def test_rejects_corrupted_grammars():
    data = Grammar.of(np.arange(99)).to_bytes()
    # Both payloads are intentionally corrupted: one has invalid magic bytes, the other is truncated.
    for corrupted, message in (
        (b"JUNK" + data[4:], "not a token grammar"),
        (data[:-1], "cut short"),
    ):
        with pytest.raises(ValueError, match=message):
            Grammar.from_bytes(corrupted)


def test_files_store_all_rows_in_order_and_support_random_access(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(6)
    tokenizer_file = TokenizerFile.named(FILE_TOKENIZER, 2)
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(rng, 60)) for n in rng.sample(range(-50, 500), 150)),
    ]
    TokenFiles(spark, tmp_path / "ids").write(
        documents(spark, rows), tokenizer_file, shard_bytes=2_000
    )
    assert len(list(Path(tmp_path, "ids").glob("*.parquet"))) > 1

    token_files = TokenFiles(spark, tmp_path / "ids")
    stored_rows = token_files.documents().orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert Counter(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter(zip(doc_ids, tokenize_texts(tokenizer_file, texts)))
    assert [row.doc_id for row in stored_rows] == sorted(doc_ids, key=rank_of)
    assert [row.start for row in stored_rows] + [token_files.n_tokens()] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ]

    rows_in_range = [row for row in stored_rows if 100 <= rank_of(row.doc_id) <= 140]
    assert token_files.documents(100, 140).orderBy("start").collect() == rows_in_range
    token_stream = list(
        chain.from_iterable(unpack_token_ids(row.ids) for row in stored_rows)
    )
    for start, stop in (
        (7, 8),
        (1_234, 9_876),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
    ):
        segments = sorted(token_files.between(start, stop).collect())
        assert (
            list(
                chain.from_iterable(
                    unpack_token_ids(segment.ids) for segment in segments
                )
            )
            == token_stream[start:stop]
        )


def test_heavily_duplicated_rows_are_written_by_multiple_tasks(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    token_files = TokenFiles(spark, tmp_path / "ids")
    tokenizer_file = TokenizerFile.named(FILE_TOKENIZER, 2)
    token_files.write(
        spark.range(400, numPartitions=4).selectExpr(
            "7L AS doc_id", "'the same' AS text"
        ),
        tokenizer_file,
    )
    assert len(list(Path(tmp_path, "ids").glob("*.parquet"))) == 4
    (ids,) = tokenize_texts(tokenizer_file, ["the same"])
    stored_rows = token_files.documents().orderBy("start").collect()
    assert [(row.start, unpack_token_ids(row.ids)) for row in stored_rows] == [
        (n * len(ids), ids) for n in range(400)
    ]


def test_allows_empty_dataset_but_raises_on_missing_path_or_overwrite(spark, tmp_path):
    token_files = TokenFiles(spark, tmp_path / "ids")
    tokenizer_file = TokenizerFile.named(FILE_TOKENIZER, 2)
    with pytest.raises(FileNotFoundError):
        token_files.documents()
    token_files.write(documents(spark, []), tokenizer_file)
    assert token_files.documents().isEmpty() and token_files.n_tokens() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(documents(spark, [(1, "more")]), tokenizer_file)
