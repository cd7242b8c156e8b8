"""Exact Jaccard similarity join within one bounded tile of sets, using set relations to skip redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (VLDB 2017).
"""

from collections.abc import Iterator

import numpy as np

from claimlake.llm.arrays import run_start_mask, distinct, parent_indices, concat_ranges


class SkippingJoin:
    """Self-join of the sorted sets concatenated in ``tokens``, on Jaccard similarity of at least ``percent`` percent.

    ``prefix_indices`` locates the prefix tokens assigned to this tile within ``tokens``. The join finds every
    matching pair whose first common token is one of them.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        prefix_indices: np.ndarray,
        percent: int,
    ):
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._percent = percent
        set_ids = parent_indices(self._sizes)
        order = np.argsort(tokens)
        is_run_start = run_start_mask(tokens[order])
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[order] = np.cumsum(is_run_start) - 1
        self._holders = set_ids[order]
        self._holder_offsets = np.append(np.flatnonzero(is_run_start), len(tokens))
        self._is_indexed = np.zeros(len(tokens), bool)
        self._is_indexed[prefix_indices] = True

        # Each token's posting list has one block per set size, and each block is sorted by token position.
        prefix_set_ids = set_ids[prefix_indices]
        block_keys = self._tokens[prefix_indices] << 32 | self._sizes[prefix_set_ids]
        positions = prefix_indices - offsets[prefix_set_ids]
        order = np.lexsort((positions, block_keys))
        is_run_start = run_start_mask(block_keys[order])
        self._blocks = block_keys[order][is_run_start]
        self._block_starts = np.flatnonzero(is_run_start)
        self._entries = (np.cumsum(is_run_start) - 1) << 32 | positions[order]
        self._entry_sets = prefix_set_ids[order]

    def links(
        self, probe_mask: np.ndarray, target_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in ``probe_mask`` with its matches in ``target_mask``, emitting each pair at most once.

        A set probes the index only if no earlier set is similar to it. Pending probes among its matches and near
        matches skip the lookup: their overlaps are derived incrementally from its own, using the few differing tokens.
        """
        pending_mask = probe_mask.copy()
        target_mask = target_mask.copy()
        for base_id in np.flatnonzero(probe_mask):
            if not pending_mask[base_id]:
                continue
            pending_mask[base_id] = target_mask[base_id] = False
            if not target_mask.any():
                return
            candidates = self.candidates(base_id)
            candidates = candidates[(pending_mask | target_mask)[candidates]]
            candidate_overlaps = self._verified(base_id, candidates)
            base_size = self._sizes[base_id]
            candidate_sizes = self._sizes[candidates]
            is_match = candidate_overlaps >= self._needed(base_size, candidate_sizes)
            yield base_id, candidates[is_match & target_mask[candidates]]

            base_overlaps = None
            is_near_match = (
                base_size + candidate_sizes - 2 * candidate_overlaps
                < candidate_overlaps
            )
            for similar_id in candidates[
                (is_match | is_near_match) & pending_mask[candidates]
            ]:
                pending_mask[similar_id] = target_mask[similar_id] = False
                if not target_mask.any():
                    return
                if base_overlaps is None:
                    base_overlaps = self._overlaps(self._set(base_id))
                yield similar_id, np.flatnonzero(
                    target_mask & self._derived(similar_id, base_id, base_overlaps)
                )

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the sets that share an indexed token with ``probe_id`` and pass the length and positional filters.

        Blocks outside the size range are skipped, and each scan stops at the first position too late to meet the threshold.
        """
        probe_size = self._sizes[probe_id]
        percent = self._percent
        positions = np.flatnonzero(
            self._is_indexed[self._offsets[probe_id] : self._offsets[probe_id + 1]]
        )
        token_keys = self._set(probe_id)[positions] << 32
        min_size = -(-probe_size * percent // 100)
        max_sizes = np.clip(
            (probe_size - positions) * (100 + percent) // percent - probe_size,
            min_size - 1,
            2**32 - 1,
        )
        first_block_ids = np.searchsorted(self._blocks, token_keys | min_size)
        block_ids = concat_ranges(
            first_block_ids,
            np.searchsorted(self._blocks, token_keys | max_sizes, "right")
            - first_block_ids,
        )

        candidate_sizes = self._blocks[block_ids] & (2**32 - 1)
        starts = self._block_starts[block_ids]
        ends = np.searchsorted(
            self._entries,
            block_ids << 32
            | (candidate_sizes - self._needed(probe_size, candidate_sizes)),
            "right",
        )
        return distinct(self._entry_sets[concat_ranges(starts, ends - starts)])

    def answered_here(self, probe_id: int, matches: np.ndarray) -> np.ndarray:
        """Return the ``matches`` whose first common token with ``probe_id`` is indexed here. Other tiles count the rest."""
        tokens = self._set(probe_id)
        starts = self._holder_offsets[tokens]
        ends = self._holder_offsets[tokens + 1]
        pending_mask = np.zeros(len(self._sizes), bool)
        pending_mask[matches] = True
        owned_matches = [matches[:0]]
        for position in np.flatnonzero(ends - starts > 1):
            if not pending_mask.any():
                break
            postings = self._holders[starts[position] : ends[position]]
            if self._is_indexed[self._offsets[probe_id] + position]:
                owned_matches.append(postings[pending_mask[postings]])
            pending_mask[postings] = False
        return np.concatenate(owned_matches)

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _needed(self, probe_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that meets the threshold for ``probe_size`` and each of ``candidate_sizes``."""
        return -(
            -(probe_size + candidate_sizes) * self._percent // (100 + self._percent)
        )

    def _verified(self, probe_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set ``probe_id`` with each of ``candidates``."""
        in_probe = np.zeros(len(self._holder_offsets), bool)
        in_probe[self._set(probe_id)] = True
        candidate_sizes = self._sizes[candidates]
        is_shared = in_probe[
            self._tokens[concat_ranges(self._offsets[candidates], candidate_sizes)]
        ]
        return np.bincount(
            parent_indices(candidate_sizes)[is_shared], minlength=len(candidates)
        )

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        starts = self._holder_offsets[tokens]
        postings = self._holders[
            concat_ranges(starts, self._holder_offsets[tokens + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self._sizes))

    def _derived(
        self, similar_id: int, base_id: int, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sets matching ``similar_id``, derived from the ``overlaps`` of ``base_id`` with all sets."""
        similar_tokens = self._set(similar_id)
        base_tokens = self._set(base_id)
        overlaps = (
            overlaps
            + self._overlaps(_set_difference(similar_tokens, base_tokens))
            - self._overlaps(_set_difference(base_tokens, similar_tokens))
        )
        return overlaps >= self._needed(len(similar_tokens), self._sizes)


def _set_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the tokens in ``left`` that are not in ``right``, which must be sorted in ascending order."""
    return left[right.take(np.searchsorted(right, left), mode="clip") != left]
