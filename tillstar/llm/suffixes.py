"""Suffix array construction for a single shard."""

import numpy as np

from tillstar.llm.ragged import run_start_mask, run_end_mask


def packed_prefixes(
    symbols: np.ndarray, bits_per_symbol: int, prefix_length: int
) -> np.ndarray:
    """Pack the first ``prefix_length`` symbols of each suffix into one integer, zero-padded past the end of the text."""
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: max(len(symbols) - shift, 0)] |= symbols[shift:]
    return keys


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``. A suffix that is a prefix of another sorts first.

    Uses prefix doubling (Manber and Myers, 1993), starting with as many symbols as fit in one machine word.
    Each later round sorts only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    keys = packed_prefixes(symbols.astype(np.int64) + 1, bits_per_symbol, prefix_length)
    order = np.empty(n_symbols, np.int64)
    rank = np.zeros(n_symbols + 1, np.int64)
    slots = tied = np.arange(n_symbols)
    while len(tied):
        key_order = np.argsort(keys)
        order[slots] = tied = tied[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[tied] = np.maximum.accumulate(slots * is_run_start) + 1
        still_tied = np.flatnonzero(~(is_run_start & run_end_mask(is_run_start)))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] << 32 | rank[np.minimum(tied + prefix_length, n_symbols)]
        prefix_length *= 2
    return order
