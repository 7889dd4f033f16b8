"""Delta and varint encoding for sorted lists of item codes.

A code stores an ID above 32 flag bits. It is encoded as the delta from the previous ID, combined with its lowest
flag bit. The other flags follow as a second varint only if any is set. A varint uses one byte per seven bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastewatch.kernels.arrays import flatten_lists, list_lengths

FLAG_BITS = 32
# An encoded value modulo 3 gives its kind: a delta whose lowest flag is 0 or 1, or the other flags (2).
N_KINDS = 3
OTHER_FLAGS = 2


def pack_codes(baskets: pa.Array) -> pa.Array:
    """Encode each list of codes as a byte string. Lists must be non-empty, ascending and non-negative."""
    codes = flatten_lists(baskets)
    basket_ends = np.cumsum(list_lengths(baskets))
    ids = codes >> FLAG_BITS
    other_flags = (codes & ((1 << FLAG_BITS) - 1)) >> 1
    deltas = np.diff(ids, prepend=0)
    deltas[basket_ends[:-1]] = ids[basket_ends[:-1]]
    code_offsets = np.append(0, np.cumsum(1 + (other_flags > 0)))
    values = np.repeat(other_flags * N_KINDS + OTHER_FLAGS, np.diff(code_offsets))
    values[code_offsets[:-1]] = deltas * N_KINDS + (codes & 1)
    data, byte_offsets = _encode_varints(values)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[code_offsets[np.append(0, basket_ends)]]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(baskets), buffers).cast(
        pa.binary()
    )


def unpack_codes(packed: pa.Array) -> pa.Array:
    """Decode byte strings into lists of codes. Inverse of :func:`pack_codes`."""
    packed = packed.cast(pa.large_binary())
    _, offset_buffer, data = packed.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int64, len(packed) + 1, packed.offset * 8
    )
    values, starts = _decode_varints(
        np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    )
    values, kind = np.divmod(values, N_KINDS)
    delta_indices = np.flatnonzero(kind != OTHER_FLAGS)
    flag_indices = np.flatnonzero(kind == OTHER_FLAGS)
    basket_offsets = np.searchsorted(
        starts[delta_indices], byte_offsets - byte_offsets[0]
    )
    prefix_sums = np.append(0, np.cumsum(values[delta_indices]))
    codes = (
        prefix_sums[1:]
        - np.repeat(prefix_sums[basket_offsets[:-1]], np.diff(basket_offsets))
    ) << FLAG_BITS | kind[delta_indices]
    codes[flag_indices - np.arange(len(flag_indices)) - 1] |= values[flag_indices] << 1
    return pa.ListArray.from_arrays(basket_offsets.astype(np.int32), codes)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints (low bits first, top bit marks continuation). Return the bytes and their offsets."""
    offsets = np.append(
        0,
        np.cumsum(1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")),
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints and return the values with their starting byte offsets."""
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    first_bytes = data[starts]
    values = (first_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(first_bytes > 127)
    n_read = 1
    while len(pending):
        next_bytes = data[starts[pending] + n_read]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * n_read
        pending = pending[next_bytes > 127]
        n_read = n_read + 1
    return values, starts
