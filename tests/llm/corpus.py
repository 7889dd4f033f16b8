"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastewatch.llm.tokenizer import TokenizerFile
from tests.shop import create_df

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "su", "ti", "vö", "wa", "zo")
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = tuple(
    """id digest row words position hash count fingerprint label first spans lines kept ranges tiles probabilities
    similarity best families start length piece ids number offset rank vector cell a.b""".split()
)

Document = tuple[int | None, str | None]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def make_edge_case_documents(
    first_id: int = 900, n_long_words: int = 30_000
) -> list[Document]:
    """Build documents with null, empty, blank and very long texts, duplicate rows, an ID with two texts and null IDs."""
    rng = Random(first_id)
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        "漢字 \U0001f33f é́ " * 9,
        generate_text(rng, n_long_words),
    ]
    duplicate_row = (
        first_id + 10,
        f"{generate_text(rng, 20)}\n{generate_text(rng, 20)}",
    )
    same_id_rows = [(first_id + 11, generate_text(rng, 30)) for _ in range(2)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, duplicate_row[1]),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def build_expected_rows(rows: Iterable[Document]) -> list[tuple]:
    """Return the expected filter output for ``rows``, including the columns added by :func:`documents`."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def rank_of(doc_id: int | None) -> float:
    return np.inf if doc_id is None else doc_id


def tokenize_texts(
    tokenizer_file: TokenizerFile, texts: Sequence[str | None]
) -> list[tuple[int, ...]]:
    """Return the token IDs of each full text, followed by the end-of-text token ID."""
    encodings = Tokenizer.from_file(str(tokenizer_file.path)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [(*encoding.ids, tokenizer_file.end_id) for encoding in encodings]


def unpack_token_ids(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())
