"""Sequential anomaly detection on sensor latencies, using a baseline updated only with normal values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastewatch.kernels.arrays import values

# Initial and maximum number of latencies evaluated per iteration.
FIRST_STRIDE, MAX_STRIDE = 256, 16_384


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations."""

    n: int = 0
    mean: float = 0.0
    m2: float = 0.0


class BandParams(NamedTuple):
    """Half-width in sigmas, warm-up count and minimum standard deviation of the normal band."""

    sigmas: float
    warm_up: int
    min_stddev: float


# Keyed by (sensor, slice).
Baselines = dict[tuple[int, int], Moments]


def walk(
    limits: BandParams, baseline: Moments, latencies: np.ndarray
) -> tuple[np.ndarray, Moments]:
    """Return an anomaly flag for each latency, and the final baseline.

    Uses fixed-point iteration: compute running baselines from tentative flags, then recompute the flags. The new
    flags are correct up to and including the first mismatch; the rest are tentative for the next iteration.
    """
    flags = np.zeros(len(latencies), dtype=bool)
    offset = 0
    stride = FIRST_STRIDE
    while offset < len(latencies):
        chunk = latencies[offset : offset + stride]
        tentative_flags = flags[offset : offset + stride]
        with np.errstate(all="ignore"):
            n, mean, m2 = _running_moments(baseline, chunk, ~tentative_flags)
            threshold = limits.sigmas * np.maximum(
                np.sqrt(m2 / (n - 1)), limits.min_stddev
            )
            new_flags = (n[:-1] > limits.warm_up) & (
                np.abs(chunk - mean[:-1]) >= threshold[:-1]
            )
        n_converged = int(np.argmax(np.append(new_flags != tentative_flags, True)))
        tentative_flags[:] = new_flags
        if n_converged:
            offset = offset + n_converged
            baseline = Moments(
                int(n[n_converged]), float(mean[n_converged]), float(m2[n_converged])
            )
            stride = min(MAX_STRIDE, max(FIRST_STRIDE, 4 * n_converged))
    return flags, baseline


def _running_moments(
    baseline: Moments, latencies: np.ndarray, is_normal: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the moments before each latency and after the last. Values are mean-centred to keep the sums small."""
    origin = baseline.mean if baseline.n else latencies[0]
    deviations = np.append(0.0, np.where(is_normal, latencies - origin, 0.0))
    n = np.cumsum(np.append(baseline.n, is_normal))
    total = np.cumsum(deviations)
    mean_offset = total / np.maximum(n, 1)
    return (
        n,
        origin + mean_offset,
        np.maximum(
            baseline.m2 + np.cumsum(deviations * deviations) - mean_offset * total, 0.0
        ),
    )


def flag_frozen(
    limits: BandParams, starts: Baselines, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``n_baseline`` and ``abnormal`` to rows sorted by ``sensor``, ``slice`` and time, in constant memory."""
    group_key, baseline = None, Moments()
    for batch in batches:
        sensors, slices, latencies = (
            values(batch[name]) for name in ("sensor", "slice", "latency")
        )
        boundaries = (
            np.flatnonzero((sensors[1:] != sensors[:-1]) | (slices[1:] != slices[:-1]))
            + 1
        )
        baseline_counts = np.empty(len(batch), np.int64)
        flags = np.empty(len(batch), np.int32)
        for start, end in pairwise([0, *boundaries, len(batch)]):
            if (sensors[start], slices[start]) != group_key:
                group_key = (sensors[start], slices[start])
                baseline = starts.get(group_key, Moments())
            abnormal, updated_baseline = walk(limits, baseline, latencies[start:end])
            baseline_counts[start:end] = np.cumsum(
                np.append(baseline.n, ~abnormal[:-1])
            )
            flags[start:end], baseline = abnormal, updated_baseline
        yield batch.append_column(
            "n_baseline", pa.array(baseline_counts)
        ).append_column("abnormal", pa.array(flags))


def final_baselines(
    limits: BandParams,
    reached: Mapping[int, Moments],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the baseline of each ``sensor`` after processing its ``latencies``, starting from ``reached``."""
    for batch in batches:
        for sensor, latencies in zip(batch["sensor"].to_pylist(), batch["latencies"]):
            _, baseline = walk(
                limits, reached.get(sensor, Moments()), values(latencies.values)
            )
            yield pa.RecordBatch.from_pylist([{"sensor": sensor, **baseline._asdict()}])
