"""Ragged arrays and hashes: the NumPy steps that several operators take inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Rows of different lengths: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        starts = self.bounds.take(rows)
        lengths = self.bounds[1:].take(rows) - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def substitute(self, table: "Ragged") -> "Ragged":
        """Replace every value by the row of `table` that it names."""
        taken = table.take(self.values)
        return Ragged(taken.values, taken.bounds[self.bounds])

    def append(self, other: "Ragged") -> "Ragged":
        """These rows and then the other's."""
        return Ragged(
            np.append(self.values, other.values),
            np.append(self.bounds, self.bounds[-1] + other.bounds[1:]),
        )

    def rows(self, start: int, stop: int) -> "Ragged":
        """A run of rows, without copying their values."""
        bounds = self.bounds[start : stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges that begin at `starts`, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_bound = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_bound[1:-1])
    return np.flatnonzero(is_bound)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs `(start, stop)` of even size, which exceed `limit` by less than their last item."""
    bounds = lengths_to_offsets(sizes)
    count = bounds[-1] // limit + 1
    return pairwise(run_offsets(bounds[:-1] // (bounds[-1] // count + 1)).tolist())


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys, one to one."""
    mixed = keys ^ (keys >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """The bytes of each value of a string or binary array without nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)
    return Ragged(np.frombuffer(data or b"", np.uint8), bounds).rows(
        binary.offset, binary.offset + len(binary)
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_to_matrix(rows: pa.Array, dtype, width: int) -> np.ndarray:
    """The matrix that `binary_rows` took apart."""
    return to_ragged_bytes(rows).values.view(dtype).reshape(len(rows), width)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one little-endian integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole string."""
    data = to_ragged_bytes(strings)
    counts = data.lengths // 8 + 1
    place = concat_ranges(0, counts)
    at = np.repeat(data.bounds[:-1], counts) + 8 * place
    left = (np.repeat(data.bounds[1:], counts) - at).astype(np.uint64)
    chunks = sliding_uint64(data.values)[at]
    chunks = np.where(
        left < 8, chunks & ((np.uint64(1) << (8 * (left & 7))) - 1), chunks
    )
    return np.add.reduceat(
        mix64(chunks ^ mix64(left + GOLDEN_RATIO_64)), lengths_to_offsets(counts)[:-1]
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts at ASCII white space: each text's words as numbers, and the distinct words that these name."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    numbers = words.indices.to_numpy()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    empty = np.flatnonzero(numbers == pc.index(words.dictionary, "").as_py())
    return (
        Ragged(np.delete(numbers, empty), bounds - np.searchsorted(empty, bounds)),
        words.dictionary,
    )
