"""Shingling, PartEnum signatures and exact Jaccard verification of candidate sets.

Sets with a high Jaccard similarity differ in few elements. PartEnum (Arasu, Ganti and Kaushik,
2006) splits the element domain into partitions and each partition into cells. Each signature hashes
the set's elements in one fixed-size subset of a partition's cells. A differing element changes only
the signatures that cover its cell, so similar sets are guaranteed to share some of the others.
"""

import math
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, mix_bits
from tallyhouse.llm.words import WHITE_SPACE, hash_words, split_words


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text. A too-short text is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, np.sign(word_counts))
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(
        words.vocabulary
    )[words.ids]

    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    factors = mix_bits(np.arange(1, shingle_words + 1, dtype=np.uint64)) | np.uint64(1)
    for shift, factor in enumerate(factors):
        hashes += padded[shift : shift + len(hashes)] * factor
    hashes = mix_bits(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return np.split(hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets[1:-1]])


class PartEnum:
    """Generates a signature for each combination of ``chosen`` out of a partition's ``cells``.

    Sets are grouped into size bands, where band ``b`` holds the sizes with bit length ``b``. A pair
    is matched in the smaller set's band, so a set also gets signatures for any lower band that
    could contain a match. Each band has enough partitions that similar sets share at least
    ``surplus`` times as many signatures as can differ at the band's maximum Hamming distance.
    """

    def __init__(self, similarity: Fraction, cells: int, chosen: int, surplus: float):
        self._shared = similarity.numerator
        self._of = similarity.denominator
        self._cells = cells
        self._subsets = np.array(list(combinations(range(cells), chosen)))
        self._spoiled_by_one = math.comb(cells - 1, chosen - 1)
        self._surplus = surplus
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def bands(self, size: int) -> range:
        min_match_size = -(-size * self._shared // self._of)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def spoiled(self, band: int, size: int) -> int:
        """Return the maximum number of signatures that differ from a similar set's in a band."""
        smaller_size = min(size, (1 << band) - 1)
        return (
            smaller_size
            * (self._of - self._shared)
            // self._shared
            * self._spoiled_by_one
        )

    def surviving(self, band: int) -> int:
        """Return the minimum number of signatures that similar sets share in a band."""
        return int(self._surplus * self.spoiled(band, 1 << band)) + 2 * len(
            self._subsets
        )

    def sign(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted set's signatures for a band, and the number of elements each covers."""
        cell_starts, salts = self._layout(band)
        offsets = np.append(shingles.searchsorted(cell_starts), len(shingles))
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        shingles.cumsum(out=prefix_sums[1:])
        return (self._by_subset(prefix_sums[offsets]) + salts).view(
            np.int64
        ), self._by_subset(offsets)

    def _by_subset(self, prefix_sums: np.ndarray) -> np.ndarray:
        cell_sums = (prefix_sums[1:] - prefix_sums[:-1]).reshape(-1, self._cells)
        return sum(cell_sums[:, cells] for cells in self._subsets.T).ravel()

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's lower bound in the hash space, and a distinct salt per signature."""
        if band not in self._layouts:
            min_signatures = self.spoiled(band, 1 << band) + self.surviving(band)
            num_partitions = math.ceil(min_signatures / len(self._subsets))
            num_cells = num_partitions * self._cells
            cell_starts = np.arange(num_cells, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_cells
            )
            signature_ids = np.arange(
                num_partitions * len(self._subsets), dtype=np.uint64
            )
            self._layouts[band] = cell_starts, mix_bits(
                signature_ids + np.uint64(band << 48)
            )
        return self._layouts[band]


class Tile:
    """A small group of non-empty sets, concatenated in ``shingles``, for exact comparison."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, similarity: Fraction):
        self._distinct, self._elements = np.unique(shingles, return_inverse=True)
        self._bounds = offsets
        self._sizes = np.diff(offsets)
        self._similarity = similarity

    def later_partners(self, probe: int) -> np.ndarray:
        """Return the indices of the sets after ``probe`` that meet the Jaccard threshold with it."""
        start, end = self._bounds[probe : probe + 2]
        in_probe = np.zeros(len(self._distinct), bool)
        in_probe[self._elements[start:end]] = True
        starts = self._bounds[probe + 1 : -1] - end
        intersection = np.add.reduceat(
            in_probe[self._elements[end:]], starts, dtype=np.int64
        )
        union = self._sizes[probe] + self._sizes[probe + 1 :] - intersection
        is_match = (
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator
        )
        return probe + 1 + np.flatnonzero(is_match)

    def roots(self, probes: Iterable[int]) -> np.ndarray:
        """Return the lowest index in each set's connected component, given matches of ``probes``.

        A probe is skipped if it is already connected to every set after it.
        """
        roots = np.arange(len(self._sizes))
        for probe in probes:
            if (roots[probe + 1 :] != roots[probe]).any():
                roots_to_merge = np.append(
                    roots[self.later_partners(probe)], roots[probe]
                )
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots

    def link_counts(self, chunk_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the ``weights`` of each set's matches in the other chunk, or within the only chunk.

        ``chunk_ids`` must be sorted ascending and contain one or two distinct values.
        """
        counts = np.zeros(len(weights), np.int64)
        for probe in np.flatnonzero(chunk_ids == chunk_ids[0]):
            matches = self.later_partners(probe)
            matches = matches[chunk_ids[matches] == chunk_ids[-1]]
            counts[probe] += weights[matches].sum()
            counts[matches] += weights[probe]
        return counts
