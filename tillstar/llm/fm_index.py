"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized phrase search."""

import numpy as np

from tillstar.llm.suffixes import suffix_array


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    Each level stably partitions the symbols by one bit, least significant first, so the leaves are in sorted
    order. For symbol ``c``, traversing from a position to a leaf with rank queries gives the number of smaller
    symbols plus the rank of ``c`` at that position, which is the LF mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_position(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for the given symbol, defaulting to the symbol stored there."""
        for level, bit_vector in enumerate(self._levels):
            go_right = (
                bit_vector[positions] if symbols is None else symbols >> level & 1
            )
            ranks = bit_vector.rank(positions)
            positions = np.where(
                go_right, bit_vector.n_zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """The BWT of a text of positive symbols, with its suffix array sampled every ``sample_rate`` text positions."""

    def __init__(self, text: np.ndarray, sample_rate: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._n_rows = len(text)
        self._largest = text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of rows whose suffixes start with each phrase ``symbols[start:end]``.

        Uses backward search, stopping early for each phrase once its range is empty.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._n_rows)
        active = np.flatnonzero(ends > starts)
        cursor = ends - 1
        while len(active):
            query_symbols = symbols[cursor[active]]
            low[active] = self._transform.leaf_position(low[active], query_symbols)
            in_alphabet = (query_symbols > 0) & (query_symbols <= self._largest)
            high[active] = np.where(
                in_alphabet,
                self._transform.leaf_position(high[active], query_symbols),
                low[active],
            )
            cursor[active] -= 1
            active = active[
                (low[active] < high[active]) & (cursor[active] >= starts[active])
            ]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.leaf_position(rows[~is_sampled])
            steps = steps + 1
        return positions
