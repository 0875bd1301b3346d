"""Small NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPARSE_VECTOR = "struct<columns: array<int>, values: array<double>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, with the constants of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def iter_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """The pieces ``data[start:end]``, made one at a time and without a loop in Python."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal neighbours."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most ``budget`` plus the cost of their last element."""
    cuts = run_starts(lengths_to_offsets(costs)[:-1] // budget).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(costs)]))


def top_k_per_group(
    group: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int
) -> np.ndarray:
    """Indices of each group's ``k`` highest scores, by group and best first; low ``tie`` wins."""
    order = np.lexsort((tie, -score, group))
    starts = run_starts(group[order])
    return order[spans(starts, np.minimum(np.diff(starts, append=len(order)), k))]


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Arrow lists of the given lengths over consecutive ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrow structs with the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors laid end to end: row ``i`` holds ``lengths[i]`` columns and their values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> SparseRows:
        """Read a column of type ``SPARSE_VECTOR``."""
        columns, values = vectors.combine_chunks().flatten()
        lengths = columns.value_lengths().to_numpy()
        return cls(lengths, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """The rows as a column of type ``SPARSE_VECTOR``."""
        return struct_array(
            columns=list_array(self.lengths, self.columns.astype(np.int32)),
            values=list_array(self.lengths, self.values.astype(np.float64)),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        entries = spans(lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.columns[entries], self.values[entries]
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every row with every row of ``dense``."""
        rows = parent_indices(self.lengths)
        products = np.empty((len(self), len(dense)))
        for number, other in enumerate(dense):
            products[:, number] = np.bincount(
                rows, self.values * other[self.columns], len(self)
            )
        return products
