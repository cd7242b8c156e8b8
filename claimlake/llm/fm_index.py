"""An FM-index over word IDs (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from claimlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from claimlake.llm.suffix_array import END, build_suffix_array


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each of ``positions``."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    Each level stores one bit of every symbol. The next level orders the nodes for bit 0 before those for bit 1.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << shift)).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = lengths_to_offsets(np.bincount(symbols))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of ``symbols`` before the corresponding position."""
        for shift, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each of ``positions`` and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for shift, level in enumerate(self._levels):
            bits = level.get(positions)
            symbols |= bits.astype(np.int64) << shift
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(bits, level.zeros + ones, positions - ones)


class FMIndex:
    """An index storing the Burrows-Wheeler transform of `END`-terminated texts of positive symbols in a wavelet tree.

    The suffix array is sampled at the start of each text and at every ``sample_every``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        suffix_array = build_suffix_array(symbols)
        bwt = np.roll(symbols, 1).take(suffix_array)
        is_sampled = (suffix_array % sample_every == 0) | (bwt == END)
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._tree = WaveletTree(bwt)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, phrases: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every occurrence of each phrase ``phrases[start:end]``.

        Phrases must be non-empty. Symbols that are missing from the index or less than 1 never match.
        """
        matched_phrases, row_ranges = self._backward_search(phrases, starts, ends)
        counts = row_ranges[1] - row_ranges[0]
        return matched_phrases[parent_indices(counts)], self._locate(
            concat_ranges(row_ranges[0], counts)
        )

    def _backward_search(self, phrases, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matched phrases and the half-open suffix array range of each."""
        row_ranges = np.zeros((2, len(starts)), np.int64)
        row_ranges[1] = self._smaller[-1]
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            symbols = phrases[ends[active] - match_length]
            in_alphabet = (symbols > END) & (symbols < len(self._smaller) - 1)
            row_ranges[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            symbols = symbols[in_alphabet]
            row_ranges[:, active] = new_ranges = self._smaller[
                symbols
            ] + self._tree.rank(symbols, row_ranges[:, active])
            active = active[
                (new_ranges[0] < new_ranges[1])
                & (ends[active] - match_length > starts[active])
            ]
        matched_phrases = np.flatnonzero(row_ranges[0] < row_ranges[1])
        return matched_phrases, row_ranges[:, matched_phrases]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve ``rows`` to text positions by following the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
