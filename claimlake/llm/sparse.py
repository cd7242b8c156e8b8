"""Compressed sparse row (CSR) matrices with the products needed by a factorization machine."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import BinaryIO

import numpy as np

from claimlake.llm.arrays import run_start_mask, lengths_to_offsets

ENTRY = np.dtype([("column", "<i4"), ("value", "<f4")])

# Approximate batch size for multiplying spilled rows. Peak memory can be up to 20 times this size.
_PART_BYTES = 2**23


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Rows must be non-empty, with distinct columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``array @ rows`` to `__rmatmul__`.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.offsets) - 1, self.width

    @property
    def dtype(self) -> np.dtype:
        return self.values.dtype

    def packed(self) -> list[bytes]:
        """Serialise each row to bytes as an array of `ENTRY` records."""
        entries = np.empty(len(self.columns), ENTRY)
        entries["column"], entries["value"] = self.columns, self.values
        return [
            entries[start:end].tobytes()
            for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        starts = self.offsets[rows]
        ends = self.offsets[rows + 1]
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        columns, values = (
            np.concatenate([data[span] for span in spans])
            for data in (self.columns, self.values)
        )
        return SparseRows(
            lengths_to_offsets(ends - starts),
            columns.astype(np.intp),
            values,
            self.width,
        )

    def __pow__(self, exponent: int) -> SparseRows:
        return replace(self, values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        def matvec(vector: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                vector.take(self.columns) * self.values, self.offsets[:-1]
            )

        return _apply_per_vector(matvec, dense.T, self.shape[0]).T

    def __rmatmul__(self, dense: np.ndarray) -> np.ndarray:
        def rmatvec(vector: np.ndarray) -> np.ndarray:
            products = np.repeat(vector, np.diff(self.offsets)) * self.values
            return np.bincount(self.columns, products, self.width).astype(
                products.dtype
            )

        return _apply_per_vector(rmatvec, dense, self.width)


@dataclass(frozen=True)
class SpilledRows:
    """Sparse rows spilled to disk. Row ``i`` occupies ``sizes[i]`` bytes of ``file`` at offset ``starts[i]``.

    Stored column index ``c`` is remapped to ``places[c]`` on read.
    """

    file: BinaryIO
    starts: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    width: int

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.starts), self.width

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split the row indices in ``rows`` into batches small enough to load into memory."""
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(self.sizes[rows])[:-1] // _PART_BYTES)
        )
        return np.split(rows, batch_starts[1:])

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        offsets = lengths_to_offsets(self.sizes[rows] // ENTRY.itemsize)
        entries = np.empty(offsets[-1], ENTRY)
        for start, row_buffer in zip(
            self.starts[rows].tolist(), np.split(entries, offsets[1:-1])
        ):
            self.file.seek(start)
            self.file.readinto(row_buffer)
        return SparseRows(
            offsets,
            self.places.take(entries["column"]),
            entries["value"].copy(),
            self.width,
        )


def _apply_per_vector(
    multiply: Callable[[np.ndarray], np.ndarray], dense: np.ndarray, output_length: int
) -> np.ndarray:
    """Apply ``multiply`` to a vector, or to each row of a matrix in parallel. Each result has ``output_length`` elements."""
    if dense.ndim == 1:
        return multiply(dense)
    if not len(dense):
        return np.zeros((0, output_length), dense.dtype)
    with ThreadPoolExecutor() as pool:
        return np.stack(list(pool.map(multiply, dense)))
