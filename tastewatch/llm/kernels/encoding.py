"""Batch text tokenization, with a cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tastewatch.kernels.arrays import flatten_lists, list_lengths, values
from tastewatch.llm.kernels.strings import (
    to_binary_column,
    lengths_to_offsets,
    to_utf8_buffers,
)

# Limits on the per-worker cache size and the number of words per tokenizer call.
REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_CALL = 200
SPACE_PREFIXED_WORD_PATTERN = r"^ [\x21-\x7E\xC3-\xDF]"
PLAIN_WORD_PATTERN = r"^ [a-z]{1,40}$"
# Normalizer steps that leave a space and lowercase ASCII letters unchanged.
PLAIN_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Covers every kind of split point, to check whether splitting changes a tokenizer's output.
PROBE_TEXT = "It's so, isn't it.\nYes...  déjà vu   été\n\n\tA1 (b), 2.5 e.g., x \n y's.\n'tis 漢字 ! "


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer that appends ``end_id`` to each text.

    Byte-level and word-level tokenizers never merge across word boundaries, so texts are split there and token ids
    are cached per word. If splitting changes the ids of the probe text, texts are tokenized whole instead.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null ``texts`` and the offsets that delimit each text."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = (
            _word_boundaries(data, offsets) if self._takes_words else np.unique(offsets)
        )
        word_ids = self._look_up(to_binary_column(data, boundaries))
        id_offsets = lengths_to_offsets(list_lengths(word_ids))[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(
            flatten_lists(word_ids), id_offsets[1:], self.end_id
        ), id_offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        encoded = pc.dictionary_encode(words)
        # Hashing the batch's few distinct words and probing with the cache is faster than hashing the whole cache.
        matches = values(pc.index_in(self._words, encoded.dictionary).fill_null(-1))
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_words = encoded.dictionary.take(cache_misses)
        word_kinds = sum(
            values(pc.match_substring_regex(new_words, pattern))
            for pattern in (SPACE_PREFIXED_WORD_PATTERN, PLAIN_WORD_PATTERN)
        )
        all_words, all_ids = [self._words], [self._ids]
        for kind, tokenize in enumerate(
            (self._tokenize, self._tokenize_together, self._tokenize_plain)
        ):
            word_indices = cache_misses[word_kinds == kind]
            cache_indices[word_indices] = sum(map(len, all_words)) + np.arange(
                len(word_indices)
            )
            all_words.append(encoded.dictionary.take(word_indices))
            all_ids += map(
                tokenize,
                batched(
                    all_words[-1].cast(pa.string()).to_numpy(False), WORDS_PER_CALL
                ),
            )
        self._words, self._ids = pa.concat_arrays(all_words), pa.concat_arrays(all_ids)
        return self._ids.take(cache_indices[values(encoded.indices)])

    def _tokenize_plain(self, words: Sequence[str]) -> pa.Array:
        """Tokenize lowercase words, calling the model directly when possible to skip the slower preprocessing."""
        if self._space_for_model is None:
            return self._tokenize_together(words)
        return self._ask_model(words, self._space_for_model)

    def _ask_model(self, words: Sequence[str], prefix: str) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(prefix + word[1:])]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _tokenize_together(self, words: Sequence[str]) -> pa.Array:
        """Tokenize space-prefixed words as one string, which is twice as fast. The spaces preserve word boundaries."""
        if not self._takes_words:
            return self._tokenize(words)
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_ends = [end for _, end in encoding.offsets]
        offsets = np.searchsorted(
            token_ends, lengths_to_offsets([*map(len, words)]), side="right"
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.uint32)
        )

    def _tokenize(self, texts: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _takes_words(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        data, offsets = to_utf8_buffers(pa.array([probe]))
        words = (
            to_binary_column(data, _word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        return self._tokenize(words).flatten() == self._tokenize([probe]).flatten()

    @cached_property
    def _space_for_model(self) -> str | None:
        """The model's prefix for a lowercase word's leading space, or None if skipping preprocessing may be unsafe."""
        normalizer = json.loads(self.definition).get("normalizer") or {
            "normalizers": []
        }
        if any(
            step not in PLAIN_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        ):
            return None
        added_tokens = (
            token.content.lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if not self._takes_words or any(
            re.fullmatch(r" |\s*[a-z]+", token) for token in added_tokens
        ):
            return None
        bigrams = map("".join, product(ascii_lowercase, repeat=2))
        words = [
            f" {word}"
            for word in chain(
                bigrams, ((ascii_lowercase * 2)[:length] for length in range(1, 41))
            )
        ]
        expected = self._tokenize(words)
        return next(
            (
                prefix
                for prefix in ("", "Ġ")
                if self._ask_model(words, prefix) == expected
            ),
            None,
        )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the byte offsets no token spans, splitting whitespace runs as tokenizers do."""
    visible = (data > 0x20) & (data < 0x7F)
    # No UTF-8 whitespace character has a lead byte between C3 and DF.
    starts_word = visible | ((data >= 0xC3) & (data <= 0xDF))
    starts_word[offsets[offsets < len(data)]] = False
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    space = data == ord(" ")
    newline = data == ord("\n")
    punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= space[:-1] & starts_word[1:]
    is_boundary[1:-1] |= (visible[:-1] & (space | newline)[1:]) | (
        letter[:-1] & punctuation[1:]
    )
    is_boundary[2:-1] |= visible[:-2] & newline[1:-1] & starts_word[2:]
    return np.flatnonzero(is_boundary)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and serialize each slice as little-endian unsigned 32-bit integers."""
    return to_binary_column(ids.astype("<u4", copy=False).view(np.uint8), offsets * 4)
