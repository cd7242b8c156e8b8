"""Run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (SODA 2018). Index size is
proportional to the number of runs, which grows with unique content and is barely affected by duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from claimlake.llm.arrays import run_start_mask, sliding_uint64
from claimlake.llm.suffix_array import END, build_suffix_array
from claimlake.llm.texts import Texts

_STRIDE = 2**16


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs of a batch of texts, each terminated by a sentinel. Positions include the sentinels.

    Run ``i`` repeats symbol ``heads[i]`` ``lengths[i]`` times. Its first and last suffixes start at ``firsts[i]`` and
    ``lasts[i]``. ``shared[i]`` is the longest common prefix (LCP) length of its first suffix and the previous run's last.
    """

    heads: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    shared: np.ndarray

    @classmethod
    def build(cls, texts: Texts) -> RunLengthIndex:
        """Build an index over one or more ``texts``. The full suffix array is discarded after sampling."""
        symbols = np.insert(texts.data.astype(np.int16) + 1, texts.offsets[1:], END)
        suffix_array = build_suffix_array(symbols)
        bwt = np.roll(symbols, 1).take(suffix_array)
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == END))
        run_lengths = np.diff(run_starts, append=len(suffix_array))
        first_samples = suffix_array[run_starts]
        last_samples = suffix_array[run_starts + run_lengths - 1]
        return cls(
            bwt[run_starts],
            run_lengths,
            first_samples,
            last_samples,
            _common_prefix_lengths(symbols, first_samples, np.roll(last_samples, 1)),
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (positions, matches, lengths) in text order, using only the run samples.

        Each match is the start of the lexicographically preceding suffix, which has the longest LCP of all smaller
        suffixes; the length is that LCP in bytes. Within a run, the match advances with the position and the length
        decreases by one. At the start of a run, the match resets to the last sample of the previous run.
        """
        n_symbols = int(self.lengths.sum())
        packed_samples = np.sort(
            self.firsts.astype(np.int64) << 32 | np.arange(len(self.firsts))
        )
        sample_positions = packed_samples >> 32
        run_ids = packed_samples & (2**32 - 1)
        shifts = self.lasts[run_ids - 1] - sample_positions
        match_ends = sample_positions + self.shared[run_ids]
        interval_lengths = np.diff(sample_positions, append=n_symbols)
        for batch_start in range(0, len(sample_positions), _STRIDE):
            batch = slice(batch_start, batch_start + _STRIDE)
            batch_shifts = np.repeat(shifts[batch], interval_lengths[batch])
            batch_ends = np.repeat(match_ends[batch], interval_lengths[batch])
            positions = np.arange(
                sample_positions[batch_start],
                sample_positions[batch_start] + len(batch_shifts),
            )
            yield positions, positions + batch_shifts, batch_ends - positions

    def later_occurrences(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose ``length``-byte substring also occurs at an earlier position.

        Matches of at least ``length`` bytes link all occurrences of a substring. All but the earliest are flagged.
        """
        parents = np.arange(self.lengths.sum())
        linked_positions = []
        for positions, matches, match_lengths in self.matching_statistics():
            long_matches = np.flatnonzero(match_lengths >= length)
            parents[positions[long_matches]] = matches[long_matches]
            linked_positions.append(positions[long_matches])
        linked_positions = unresolved = np.concatenate(linked_positions)
        while len(unresolved):
            parents[unresolved] = parents[parents[unresolved]]
            unresolved = unresolved[parents[parents[unresolved]] != parents[unresolved]]

        members = np.concatenate([linked_positions, parents[linked_positions]])
        min_positions = parents.copy()
        np.minimum.at(min_positions, parents[linked_positions], linked_positions)
        is_duplicate = np.zeros(len(parents), bool)
        is_duplicate[members] = members > min_positions[parents[members]]
        return is_duplicate


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time and stopping at text boundaries."""
    text_ends = np.flatnonzero(symbols == END).astype(np.int32)
    remaining_bytes = np.repeat(text_ends, np.diff(text_ends, prepend=-1)) - np.arange(
        len(symbols), dtype=np.int32
    )
    max_lcp = np.minimum(remaining_bytes.take(left), remaining_bytes.take(right))
    packed_bytes = sliding_uint64(symbols.astype(np.uint8))
    lcp = max_lcp.copy()
    active_pairs, offset = np.flatnonzero(max_lcp), 0
    while len(active_pairs):
        diff_bits = (
            packed_bytes[left[active_pairs] + offset]
            ^ packed_bytes[right[active_pairs] + offset]
        )
        lcp[active_pairs] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        ).astype(np.int32)
        offset += 8
        active_pairs = active_pairs[
            np.flatnonzero((diff_bits == 0) & (max_lcp[active_pairs] > offset))
        ]
    return np.minimum(lcp, max_lcp)
