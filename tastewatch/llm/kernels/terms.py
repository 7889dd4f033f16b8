"""Compute term frequencies. Terms are lowercased words and their prefixes, which act as stems for inflected forms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastewatch.kernels.arrays import expand_ranges, list_lengths, values
from tastewatch.llm.kernels.strings import lengths_to_offsets

STEM_LENGTHS = range(3, 8)
# Suffix that distinguishes a whole word from a prefix with the same letters.
WORD_END = " "
NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
PUNCTUATION = ".,;:!?\"'()"


class TermCounts(NamedTuple):
    """Sparse document-term matrix of ``(doc, term, count)`` over ``vocabulary``, plus each document's word count."""

    vocabulary: pa.Array
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


class TermPositions(NamedTuple):
    """Occurrences of ``vocabulary`` terms by ``word`` position across all texts, plus each text's word count."""

    vocabulary: pa.Array
    word: np.ndarray
    term: np.ndarray
    n_words: np.ndarray

    def count(self, first_word: np.ndarray, n_words: np.ndarray) -> TermCounts:
        """Count terms, treating each word range as a document. Ranges may overlap."""
        start, stop = np.searchsorted(self.word, [first_word, first_word + n_words])
        doc = np.repeat(np.arange(len(start)), stop - start)
        term = self.term[expand_ranges(start, stop - start)]
        flat_index, count = np.unique(
            doc * len(self.vocabulary) + term, return_counts=True
        )
        return TermCounts(
            self.vocabulary,
            *np.divmod(flat_index, max(len(self.vocabulary), 1)),
            count,
            n_words,
        )


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in each text, restricted to ``vocabulary`` if given."""
    positions = _find_terms(texts, vocabulary)
    return positions.count(
        lengths_to_offsets(positions.n_words)[:-1], positions.n_words
    )


def count_passage_terms(
    texts: pa.Array, vocabulary: pa.Array, width: int, step: int
) -> tuple[TermCounts, np.ndarray]:
    """Return term counts per passage and the index of each text's first passage, which is the full text.

    Texts longer than ``width`` words also get sliding windows of that width with a stride of ``step`` words. The last
    window is aligned to the end of the text.
    """
    positions = _find_terms(texts, vocabulary)
    max_start = np.maximum(positions.n_words - width, 0)
    n_windows = np.where(max_start > 0, -(-max_start // step) + 1, 0)
    doc = np.repeat(np.arange(len(texts)), n_windows + 1)
    first_passage = lengths_to_offsets(n_windows + 1)[:-1]
    window = np.arange(len(doc)) - first_passage[doc] - 1
    first_word = lengths_to_offsets(positions.n_words)[doc] + np.clip(
        window * step, 0, max_start[doc]
    )
    return (
        positions.count(
            first_word, np.where(window < 0, positions.n_words[doc], width)
        ),
        first_passage,
    )


def _find_terms(texts: pa.Array, vocabulary: pa.Array | None) -> TermPositions:
    """Find term positions. Tokens are dictionary-encoded so that each distinct token is processed only once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = pc.dictionary_encode(
        pc.ascii_trim(pc.list_flatten(token_lists), PUNCTUATION)
    )
    terms, source = _extract_word_terms(tokens.dictionary)
    vocabulary = pc.unique(terms).drop_null() if vocabulary is None else vocabulary
    term_ids = values(pc.index_in(terms, vocabulary).fill_null(-1))
    in_vocab = np.flatnonzero(term_ids >= 0)
    in_vocab = in_vocab[np.argsort(source[in_vocab], kind="stable")]
    n_terms = np.bincount(source[in_vocab], minlength=len(tokens.dictionary))

    token_ids = values(tokens.indices)
    n_words = list_lengths(token_lists)
    term = term_ids[in_vocab][
        expand_ranges(lengths_to_offsets(n_terms)[token_ids], n_terms[token_ids])
    ]
    return TermPositions(
        vocabulary,
        np.repeat(np.arange(len(token_ids)), n_terms[token_ids]),
        term,
        n_words,
    )


def _extract_word_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of ``tokens`` and each term's source token index. A stem is null if the word is too short."""
    lower = pc.utf8_lower(tokens)
    is_word = values(pc.utf8_is_alnum(lower))
    parts = pc.split_pattern_regex(lower.filter(~is_word), NON_WORD_PATTERN)
    words = pa.concat_arrays([lower.filter(is_word), pc.list_flatten(parts)])
    source = np.concatenate(
        [
            np.flatnonzero(is_word),
            np.repeat(np.flatnonzero(~is_word), list_lengths(parts)),
        ]
    )
    length = values(pc.utf8_length(words))
    whole_words = pc.if_else(
        length > 0, pc.binary_join_element_wise(words, WORD_END, ""), None
    )
    stems = [
        pc.if_else(length >= n, pc.utf8_slice_codeunits(words, 0, n), None)
        for n in STEM_LENGTHS
    ]
    return pa.concat_arrays([whole_words, *stems]), np.tile(source, 1 + len(stems))
