"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): identical byte windows always get the same fingerprint.

A window's fingerprint is the minimum hash of its n-grams. Adjacent windows usually share a fingerprint, so a
text's windows collapse into a few runs. A run whose fingerprint is unique contains no duplicated windows.
"""

from dataclasses import dataclass

import numpy as np

from tillstar.llm.ragged import Ragged

# Number of windows hashed per chunk; small enough for the arrays to stay in the CPU cache.
_STEP = 1 << 14

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FingerprintRuns:
    """Run ``i`` covers the windows from ``first[i]`` to ``end[i]`` (exclusive) of text ``owner[i]``.

    ``recurs`` flags runs in which the minimum-hash n-gram occurs again, as in periodic text.
    """

    owner: np.ndarray
    first: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray
    recurs: np.ndarray


def fingerprint_runs(
    texts: Ragged, window_size: int, gram_size: int
) -> FingerprintRuns:
    """Group each text's sliding windows of ``window_size`` bytes into runs with the same fingerprint."""
    n_bytes = len(texts.values)
    n_grams = window_size - gram_size + 1
    window_ends = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    is_boundary = np.zeros(n_bytes + 1, bool)
    is_boundary[texts.offsets] = is_boundary[window_ends] = True
    # Prepend one byte so that the first window has a predecessor to compare with.
    padded = np.concatenate(
        [np.zeros(1, np.uint8), texts.values, np.zeros(window_size, np.uint8)]
    )

    boundaries, fingerprints, recurrences = [], [], []
    for start in range(0, n_bytes + 1, _STEP):
        hashes = _gram_hashes(padded[start : start + _STEP + window_size], gram_size)
        min_hashes = _sliding_reduce(np.minimum, hashes, 1, n_grams)
        run_starts = np.flatnonzero(
            (min_hashes[1:] != min_hashes[:-1]) | is_boundary[start : start + _STEP]
        )
        boundaries.append(run_starts + start)
        fingerprints.append(min_hashes[run_starts + 1])
        recurrences.append(np.flatnonzero(hashes[n_grams:] == min_hashes[:-1]) + start)

    runs = Ragged(
        np.concatenate(fingerprints).view(np.int64), np.concatenate(boundaries)
    )
    recurs = np.zeros(len(runs) + 1, bool)
    recurs[runs.row_of(np.concatenate(recurrences))] = True
    text_indices = texts.row_of(runs.offsets[:-1])
    valid_runs = np.flatnonzero(runs.offsets[:-1] < window_ends[text_indices])
    text_starts = texts.offsets[text_indices[valid_runs]]
    return FingerprintRuns(
        text_indices[valid_runs],
        runs.offsets[valid_runs] - text_starts,
        runs.offsets[valid_runs + 1] - text_starts,
        runs.values[valid_runs],
        recurs[valid_runs],
    )


def _gram_hashes(content: np.ndarray, gram_size: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += right
        return mixed

    width = 8 if gram_size >= 8 else 1
    words = np.ndarray(
        len(content) - width + 1, f"<u{width}", content, strides=(1,)
    ).astype(np.uint64)
    return _sliding_reduce(combine, words, width, gram_size) * _HASH_MULTIPLIER


def _sliding_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
