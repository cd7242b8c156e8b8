"""Blocks of texts stored as a single byte array, so a task can process thousands of documents per NumPy call."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    splitmix64_finalise,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BLOCK_BYTES = 2**21

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into blocks of about ``block_bytes`` of text to bound task memory."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        block_starts = np.flatnonzero(
            run_start_mask(byte_offsets // block_bytes)
        ).tolist()
        for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    _release_memory()


def iter_grouped_blocks(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `iter_blocks`, but keep rows with the same key in one block. The input must be sorted by ``keys``."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_group_starts(batch, keys)
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + 1
        )[group_starts]
        block_starts = group_starts[
            run_start_mask(byte_offsets // block_bytes)
        ].tolist()
        for start, end in zip(block_starts, block_starts[1:]):
            yield batch.slice(start, end - start)
        remainder = batch.slice(block_starts[-1])
    if remainder is not None:
        yield remainder
    _release_memory()


def _release_memory() -> None:
    """Release freed memory to the OS, since Python workers outlive their tasks and count towards executor memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        allocator := ctypes.CDLL(None), "malloc_trim"
    ):
        allocator.malloc_trim(0)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of the rows whose numeric ``keys`` differ from those of the previous row."""
    return np.flatnonzero(
        np.logical_or.reduce([run_start_mask(batch[key].to_numpy()) for key in keys])
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the byte ``positions`` in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def is_in(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to ``byte_class``."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(byte in byte_class for byte in range(256))
            ),
            bool,
        )

    def words(self, separators: bytes) -> Words:
        """Split the texts into words, defined as maximal runs of bytes not in ``separators``."""
        in_word = ~self.is_in(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given spans of ``data`` removed.

        The spans must be sorted and must not overlap or cross text boundaries.
        """
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)


@dataclass(frozen=True)
class Words:
    """Sorted word spans in ``data``, where text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the block's vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]).ravel(),
            len(self.data),
        )
        words_and_gaps = Texts(self.data, boundaries).to_arrow()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word. Hashes are deterministic across tasks."""
        chunks = sliding_uint64(self.data)
        hashes = splitmix64_finalise(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_finalise(
                splitmix64_finalise(tail_chunks) + chunk_offsets.astype(np.uint64)
            ),
        )
        return hashes
