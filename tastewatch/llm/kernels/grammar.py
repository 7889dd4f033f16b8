"""Re-Pair grammars over the token ids of one shard (Larsson and Moffat, "Off-line dictionary-based compression")."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property
from io import BytesIO

import numpy as np

from tastewatch.kernels.arrays import index_within_run
from tastewatch.llm.kernels.strings import lengths_to_offsets

MAGIC = b"RPG1"
# Header layout: magic bytes; terminal, rule and symbol counts; bit widths of symbols and expansion lengths.
HEADER = "<4sQQQBB"
# A rule takes about as much space as three symbols, so replacing a rarer pair saves nothing.
MIN_OCCURRENCES = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar in which symbols below ``n_terminals`` are token ids.

    Symbol ``n_terminals + i`` represents the pair ``rules[i]`` and expands to ``lengths[i]`` ids. Concatenating the
    expansions of ``symbols`` reconstructs the shard.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Build a grammar by replacing frequent pairs with new symbols until no frequent pair remains.

        Each pass replaces many pairs at once. When two overlap, the more frequent one takes precedence.
        """
        symbols = ids.astype(np.uint32)
        n_terminals = int(ids.max(initial=0)) + 1
        rules = np.empty((0, 2), np.uint32)
        lengths = np.empty(0, np.int64)
        # A rare pair cannot become frequent, so only recount pairs that were frequent or contain a new symbol.
        is_candidate = np.ones(len(symbols), dtype=bool)
        while (
            ranks := _rank_pairs_by_frequency(
                symbols, np.flatnonzero(is_candidate[:-1])
            )
        ).any():
            positions, rule_ids = _select_pairs_to_replace(ranks)
            rule_positions = np.empty(rule_ids.max() + 1, np.int64)
            rule_positions[rule_ids] = positions
            pairs = np.column_stack(
                [symbols[rule_positions], symbols[rule_positions + 1]]
            )
            symbols[positions] = n_terminals + len(rules) + rule_ids
            lengths = np.concatenate(
                [lengths, _expansion_lengths(pairs, n_terminals, lengths).sum(axis=1)]
            )
            rules = np.concatenate([rules, pairs])
            is_candidate = ranks > 0
            is_candidate[positions - 1] = True
            keep_mask = np.ones(len(symbols), dtype=bool)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            is_candidate = is_candidate.take(keep_indices)
        return cls(n_terminals, rules, lengths, symbols)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using expansion lengths to skip symbols outside the range."""
        ids = np.empty(stop - start, np.uint32)
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.symbols[first:last]
        offsets = self._offsets[first:last] - start
        while len(symbols):
            in_range = (offsets < len(ids)) & (
                offsets + _expansion_lengths(symbols, self.n_terminals, self.lengths)
                > 0
            )
            is_terminal = symbols < self.n_terminals
            terminals = np.flatnonzero(in_range & is_terminal)
            nonterminals = np.flatnonzero(in_range & ~is_terminal)
            ids[offsets[terminals]] = symbols[terminals]
            left, right = self.rules.take(
                symbols[nonterminals] - self.n_terminals, axis=0
            ).T
            offsets = np.concatenate(
                [
                    offsets[nonterminals],
                    offsets[nonterminals]
                    + _expansion_lengths(left, self.n_terminals, self.lengths),
                ]
            )
            symbols = np.concatenate([left, right])
        return ids

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by bit-packed rules, lengths and symbols, least significant bit first."""
        symbol_bits = (self.n_terminals + len(self.rules)).bit_length()
        length_bits = int(self.lengths.max(initial=1)).bit_length()
        sizes = (
            self.n_terminals,
            len(self.rules),
            len(self.symbols),
            symbol_bits,
            length_bits,
        )
        sections = (
            (self.rules.ravel(), symbol_bits),
            (self.lengths, length_bits),
            (self.symbols, symbol_bits),
        )
        return struct.pack(HEADER, MAGIC, *sizes) + b"".join(
            _pack_bits(*section) for section in sections
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        source = BytesIO(data)
        magic, *sizes = struct.unpack(
            HEADER, _read_exact(source, struct.calcsize(HEADER))
        )
        if magic != MAGIC:
            raise ValueError("not a token grammar")
        n_terminals, n_rules, n_symbols, symbol_bits, length_bits = sizes
        rules = _unpack_bits(source, 2 * n_rules, symbol_bits).reshape(-1, 2)
        lengths = _unpack_bits(source, n_rules, length_bits).astype(np.int64)
        return cls(
            n_terminals, rules, lengths, _unpack_bits(source, n_symbols, symbol_bits)
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(
            _expansion_lengths(self.symbols, self.n_terminals, self.lengths)
        )


def _expansion_lengths(
    symbols: np.ndarray, n_terminals: int, rule_lengths: np.ndarray
) -> np.ndarray:
    return np.append(1, rule_lengths).take(
        symbols.astype(np.int64) - (n_terminals - 1), mode="clip"
    )


def _group_positions_by_pair(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``positions`` sorted by the pair starting at each one, and the count of each distinct pair."""
    n_symbols = int(symbols.max(initial=0)) + 1
    position_bits = len(symbols).bit_length()
    pairs = symbols[positions].astype(np.int64) * n_symbols + symbols[positions + 1]
    if n_symbols**2 << position_bits < 2**63:
        # Sorting packed (pair, position) keys is several times faster than argsort.
        packed_keys = np.sort(pairs << position_bits | positions)
        pairs = packed_keys >> position_bits
        positions = packed_keys & (2**position_bits - 1)
    else:
        pairs, positions = np.sort(pairs), positions[np.argsort(pairs)]
    return positions, np.diff(
        np.flatnonzero(pairs[1:] != pairs[:-1]), prepend=-1, append=len(pairs) - 1
    )


def _rank_pairs_by_frequency(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the frequency rank of the pair starting at each of ``positions``, with 0 elsewhere and for rare pairs."""
    positions, counts = _group_positions_by_pair(symbols, positions)
    # Break ties randomly: in text order, a long repeat would shrink by only one pair per pass.
    frequent = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= MIN_OCCURRENCES)
    )
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = np.arange(
        1, len(frequent) + 1
    )
    ranks = np.zeros(len(symbols), np.int32)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return ranks


def _select_pairs_to_replace(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of pairs that outrank the pairs they overlap, and the new rule id for each."""
    is_local_max = ranks > 0
    is_local_max[1:] &= ranks[1:] >= ranks[:-1]
    is_local_max[:-1] &= ranks[:-1] >= ranks[1:]
    positions = np.flatnonzero(is_local_max)
    # In a run of one symbol, a pair overlaps itself, so keep every other position.
    positions = positions[
        index_within_run(positions - np.arange(len(positions))) & 1 == 0
    ]
    candidate_ranks = ranks[positions]
    should_replace = np.bincount(candidate_ranks) >= MIN_OCCURRENCES
    should_replace[candidate_ranks[candidate_ranks == ranks[positions + 1]]] = True
    selected = np.flatnonzero(should_replace[candidate_ranks])
    return (
        positions[selected],
        (np.cumsum(should_replace) - 1)[candidate_ranks[selected]],
    )


def _pack_bits(values: np.ndarray, n_bits: int) -> bytes:
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :n_bits], bitorder="little").tobytes()


def _unpack_bits(source: BytesIO, count: int, n_bits: int) -> np.ndarray:
    packed = np.frombuffer(_read_exact(source, (count * n_bits + 7) // 8), np.uint8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :n_bits] = np.unpackbits(
        packed, count=count * n_bits, bitorder="little"
    ).reshape(count, n_bits)
    return np.packbits(bits, bitorder="little").view("<u4")


def _read_exact(source: BytesIO, n_bytes: int) -> bytes:
    if len(data := source.read(n_bytes)) < n_bytes:
        raise ValueError("the token grammar is cut short")
    return data
