"""An FM-index over an integer sequence, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000). The wavelet tree is stored
level by level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (Information Systems, 2015).
"""

from __future__ import annotations

import numpy as np

from cardmart.llm.words import offsets, concat_ranges

NO_SYMBOL = -1


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_bits_mask
        )


class WaveletTree:
    """A wavelet matrix with one bit vector per symbol bit, least significant bit first.

    The levels correspond to radix sort passes, so traversing them with symbol `c` from position `i` yields the
    number of symbols less than `c` plus the rank of `c` at `i`. This is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for level in range(bits):
            is_one = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping for each position and symbol, defaulting to the symbol stored at that position."""
        for level, vector in enumerate(self._levels):
            is_one = (
                vector.get(positions) if symbols is None else (symbols >> level) & 1
            )
            ones_before = vector.rank(positions)
            positions = np.where(
                is_one, vector.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over non-negative `symbols`, which must end with a unique sentinel.

    The suffix array is sampled every `sample_rate` text positions, so locating a match takes fewer steps than that.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        bits = max(int(symbols.max()).bit_length(), 1)
        suffixes = suffix_array(symbols, bits)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1], bits)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in `patterns` and the start position of every match.

        Patterns may only contain symbols present in the text. Shorter patterns must be padded with NO_SYMBOL.
        """
        pattern_idx, low, high = self._backward_search(patterns)
        return np.repeat(pattern_idx, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _backward_search(
        self, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index and suffix array range of each matching pattern."""
        pattern_idx = np.arange(len(patterns))
        low = np.zeros_like(pattern_idx)
        high = np.full_like(pattern_idx, self._size)
        for column in patterns.T[::-1]:
            symbols = column[pattern_idx]
            has_symbol = symbols != NO_SYMBOL
            low[has_symbol] = self._preceding.sorted_rank(
                low[has_symbol], symbols[has_symbol]
            )
            high[has_symbol] = self._preceding.sorted_rank(
                high[has_symbol], symbols[has_symbol]
            )
            has_match = low < high
            pattern_idx = pattern_idx[has_match]
            low = low[has_match]
            high = high[has_match]
        return pattern_idx, low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping until a sampled row is reached."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return starts


def suffix_array(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round re-sorts only the suffixes that are still tied."""
    size, prefix_len = len(symbols), 62 // bits
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits | np.roll(symbols, -offset)

    order = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = order[slots[key_order]]
        keys = keys[key_order]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[(suffixes + prefix_len) % size]
        prefix_len *= 2
    return order
