"""Merge Burrows-Wheeler transforms by interleave refinement (Holt and McMillan, 2014; Egidi and Manzini, 2017).

The suffixes of each shard are sorted once. The interleave maps the shards' rows to the merged order. It is
initially sorted by the first few symbols of each suffix, and every pass over the transforms extends the sorted
prefix by one symbol without comparing any suffixes. The depth at which two adjacent rows are first separated
is the length of their longest common prefix (LCP).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.ragged import run_start_mask
from tillstar.llm.suffixes import packed_prefixes, suffix_array

# Terminator for each string in a shard. It sorts first and never matches any symbol, including itself.
END = 0

# A symbol is a byte value plus one (9 bits), so the first seven symbols of a suffix fit in a 64-bit word.
_SYMBOL_BITS, _HEAD_SYMBOLS = 9, 7


@dataclass(frozen=True)
class Transform:
    """A BWT with the preceding symbol, start position and packed prefix of each suffix, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray
    heads: np.ndarray

    @classmethod
    def of_shard(cls, text: np.ndarray, offset: int = 0) -> "Transform":
        """Build the BWT of a shard. ``text`` holds ``END``-terminated strings of 16-bit symbols from 1 to 256."""
        suffixes = suffix_array(text)
        prefixes = packed_prefixes(text, _SYMBOL_BITS, _HEAD_SYMBOLS)
        return cls(text[suffixes - 1], suffixes + offset, prefixes[suffixes])


def merge(shards: Sequence[Transform], max_depth: int) -> tuple[Transform, np.ndarray]:
    """Return the merged BWT of all shards and its LCP array.

    Refinement stops at ``max_depth`` symbols, and LCP values are capped at that depth. A block of tied rows can
    only split if the block containing its successor suffixes split in the previous pass, so each pass reads
    only the rows that just moved to a new block.
    """
    symbols, positions, prefixes = map(
        np.concatenate, zip(*[(s.symbols, s.positions, s.heads) for s in shards])
    )
    shard_offsets = np.cumsum([0] + [len(shard.symbols) for shard in shards])
    inverse_lf = np.concatenate(
        [
            np.argsort(shard.symbols, kind="stable") + offset
            for shard, offset in zip(shards, shard_offsets)
        ]
    )
    # LF mapping: the row, within the same shard, of the suffix that starts one symbol earlier.
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[inverse_lf] = np.arange(len(symbols))

    # Each shard is already sorted, so this stable sort and the final one only merge sorted runs.
    rows = np.argsort(prefixes, kind="stable")
    interleave = _Interleave(rows, _common_prefix_lengths(prefixes[rows]))
    for depth in range(_HEAD_SYMBOLS, max_depth):
        prev_symbols = symbols[rows]
        rows = rows[
            np.argsort(prev_symbols, kind="stable")[
                np.count_nonzero(prev_symbols == END) :
            ]
        ]
        if not len(rows):
            break
        rows = interleave.refine(lf_mapping[rows], rows, depth)

    order = interleave.order()
    return Transform(symbols[order], positions[order], prefixes[order]), np.minimum(
        interleave.common, max_depth
    )


class _Interleave:
    """The merged order, partitioned into blocks of tied rows. Block ``b`` spans ``size[b]`` rows from ``start[b]``."""

    def __init__(self, rows: np.ndarray, lcp: np.ndarray):
        is_block_start = lcp < _HEAD_SYMBOLS
        self.common = np.where(is_block_start, lcp, np.int32(np.iinfo(np.int32).max))
        self._block_of, self._start, self._size = (
            np.empty(len(rows), np.int64) for _ in range(3)
        )
        # Whether a new block sorts after the retained part of the block it was split from.
        self._is_after = np.zeros(len(rows), bool)
        self._n_blocks = 0
        starts = np.flatnonzero(is_block_start)
        self._add_blocks(rows, starts, np.diff(starts, append=len(rows)), False)

    def refine(
        self, rows: np.ndarray, successors: np.ndarray, depth: int
    ) -> np.ndarray:
        """Order ``rows``, tied on ``depth`` symbols, by their successors and return those moved to new blocks.

        One part of each block retains the block id and need not be read: the rows not passed in or, if there are
        none, the largest part (Hopcroft, 1971). Splitting one row from thousands of duplicates thus costs one row.
        """
        # A part is the rows of a block whose successors share a block. The remainder is the rows not passed in.
        blocks = self._block_of[rows]
        successor_blocks = self._block_of[successors]
        part_offsets = np.flatnonzero(run_start_mask(blocks, successor_blocks))
        sizes = np.diff(part_offsets, append=len(rows))
        is_after = self._is_after[successor_blocks[part_offsets]]
        is_block_start = run_start_mask(blocks[part_offsets])
        first_part = np.flatnonzero(is_block_start)
        block_idx = np.cumsum(is_block_start) - 1
        blocks = blocks[part_offsets[first_part]]
        block_starts = self._start[blocks]
        block_sizes = self._size[blocks]
        n_remaining = block_sizes - np.diff(part_offsets[first_part], append=len(rows))

        # Parts keep their relative order, with the remainder between those that sort before and after it.
        starts = (
            part_offsets
            + (block_starts - part_offsets[first_part])[block_idx]
            + is_after * n_remaining[block_idx]
        )
        self.common[starts[starts > block_starts[block_idx]]] = depth
        remainder_starts = block_starts + np.add.reduceat(sizes * ~is_after, first_part)
        self.common[
            remainder_starts[(n_remaining > 0) & (remainder_starts > block_starts)]
        ] = depth

        # Pack size (high bits) and start (low bits) into one integer so the maximum selects the largest part.
        retained = np.where(
            n_remaining > 0,
            n_remaining << 32 | remainder_starts,
            np.maximum.reduceat(sizes << 32 | starts, first_part),
        )
        self._size[blocks], self._start[blocks] = retained >> 32, retained & 0xFFFFFFFF
        relative_starts = starts - (retained & 0xFFFFFFFF)[block_idx]
        moved_parts = np.flatnonzero(relative_starts)
        rows = rows[np.repeat(relative_starts != 0, sizes)]
        self._add_blocks(
            rows,
            starts[moved_parts],
            sizes[moved_parts],
            relative_starts[moved_parts] > 0,
        )
        return rows

    def order(self) -> np.ndarray:
        return np.argsort(self._start[self._block_of], kind="stable")

    def _add_blocks(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_after: np.ndarray | bool,
    ) -> None:
        new_blocks = slice(self._n_blocks, self._n_blocks + len(starts))
        (
            self._start[new_blocks],
            self._size[new_blocks],
            self._is_after[new_blocks],
            self._n_blocks,
        ) = (starts, sizes, is_after, new_blocks.stop)
        self._block_of[rows] = np.repeat(
            np.arange(new_blocks.start, new_blocks.stop), sizes
        )


def _common_prefix_lengths(prefixes: np.ndarray) -> np.ndarray:
    """Return the number of leading symbols each sorted, packed prefix shares with the previous one."""
    lcp = np.zeros(len(prefixes), np.uint8)
    matching = np.ones(len(prefixes) - 1, bool)
    differences = prefixes[1:] ^ prefixes[:-1]
    for shift in reversed(range(0, _HEAD_SYMBOLS * _SYMBOL_BITS, _SYMBOL_BITS)):
        matching &= (differences < 1 << shift) & (
            prefixes[1:] & ((1 << _SYMBOL_BITS) - 1) << shift != END
        )
        lcp[1:] += matching
    return lcp
