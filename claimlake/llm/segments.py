"""Split texts into overlapping segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the substring with the smallest hash among those one third
of the window's length. A segment is a maximal run of windows that select the same occurrence of an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimlake.llm.arrays import (
    run_start_mask,
    distinct,
    sliding_uint64,
    splitmix64_finalise,
    concat_ranges,
)
from claimlake.llm.texts import Texts

# Scan windows in batches that fit in the CPU cache.
_STRIDE = 2**15
_POSITION_BITS = 20


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes for a window of ``window`` bytes."""
    return max(window // 3, 1)


@dataclass(frozen=True)
class Segments:
    """Segments of a batch of texts. Every window belongs to exactly one segment.

    Segment ``i`` has index ``numbers[i]`` within text ``rows[i]`` and contains ``windows[i]`` windows, starting at byte
    offset ``starts[i]`` of that text. Its anchor is at byte offset ``leads[i]`` in the segment and has hash ``anchors[i]``.
    """

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int) -> Segments:
        """Split ``texts`` into segments. Each text's segments are independent of the other texts in the batch."""
        change_points, anchor_positions, anchor_hashes = _find_anchor_changes(
            texts.data, window
        )
        window_start_limits = np.maximum(
            texts.offsets[1:] - window + 1, texts.offsets[:-1]
        )
        boundaries = distinct(
            np.concatenate([change_points, texts.offsets, window_start_limits])
        )
        starts = boundaries[:-1]
        window_counts = np.diff(boundaries)
        rows = texts.row_at(boundaries[:-1])
        in_bounds = starts < window_start_limits[rows]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        rows = rows[in_bounds]
        anchor_indices = np.searchsorted(change_points, starts, "right") - 1
        segment_counts = np.bincount(rows, minlength=len(texts))
        segment_indices = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        return cls(
            rows,
            segment_indices,
            starts - texts.offsets[rows],
            window_counts,
            anchor_positions[anchor_indices] - starts,
            anchor_hashes[anchor_indices],
        )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in ``data`` where the anchor changes, with each new anchor's position and hash."""
    anchor_size = anchor_length(window)
    changes = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - window + 1, _STRIDE):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _STRIDE + window - 1], anchor_size
        )
        minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS).view(
            np.int64
        ) | np.arange(len(hashes))
        for step in _doubling_steps(1, window - anchor_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_points = np.flatnonzero(run_start_mask(minimizers))
        anchor_positions = minimizers[change_points] & (2**_POSITION_BITS - 1)
        changes.append(
            np.stack(
                [
                    batch_start + change_points,
                    batch_start + anchor_positions,
                    splitmix64_finalise(hashes[anchor_positions]).view(np.int64),
                ]
            )
        )
    changes = np.concatenate(changes, axis=1)
    return tuple(changes[:, run_start_mask(changes[1])])


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring of ``data``."""
    initial_width = min(length, 8)
    hashes = splitmix64_finalise(
        sliding_uint64(data)[: len(data) - initial_width + 1] & (256**initial_width - 1)
    )
    for step in _doubling_steps(initial_width, length):
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> 29)
        ) * 0x9E3779B97F4A7C15 + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by pairwise merging."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
