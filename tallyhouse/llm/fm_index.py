"""An FM-index over a sequence of integer symbols, with batched pattern search."""

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel.

    Each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._set_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64)
        ) & np.uint64(1) != 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return self._set_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with the nodes of each level concatenated (a wavelet matrix).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol.
    Following an index down to a leaf gives the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each index (the LF mapping).

        ``symbols`` defaults to the symbol stored at each index.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(indices) if symbols is None else symbols >> bit & 1
            ranks = level.rank(indices)
            indices = np.where(is_set, level.zeros + ranks, indices - ranks)
        return indices


class FMIndex:
    """A pattern search index over positive symbols, based on the Burrows-Wheeler transform.

    A *row* is a suffix's index in sorted order. Neither the input nor the full suffix array is
    stored, only the suffix offsets that are multiples of ``SUFFIX_SAMPLE_INTERVAL``.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each ``symbols[end - length : end]``.

        Uses backward search, dropping a pattern once its row range is empty. Negative symbols
        never match.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._rows)
        active, consumed = np.flatnonzero(lengths), 0
        while len(active):
            consumed += 1
            symbol = symbols[ends[active] - consumed]
            low[active] = self._preceding.sorted_rank(low[active], symbol)
            next_high = self._preceding.sorted_rank(high[active], symbol)
            high[active] = np.where(symbol < 0, low[active], next_high)
            active = active[(low[active] < high[active]) & (lengths[active] > consumed)]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix offset by following the LF mapping to a sampled suffix."""
        offsets = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            sampled = self._sampled.at(rows)
            offsets[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._preceding.sorted_rank(rows[~sampled])
        return offsets
