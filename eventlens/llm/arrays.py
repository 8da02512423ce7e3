"""NumPy views of Arrow columns for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a dense matrix: 16 MB of float32 values.
MAX_CELLS = 1 << 22
# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow column of numeric lists, which must not contain nulls."""
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls.of_sizes(
            values, pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """Filter the values by the boolean mask ``keep``, preserving all rows."""
        indices = np.flatnonzero(keep)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        sizes = self.sizes[row_indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])`` in order."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def read_ints_at_each_byte(content: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer of type ``dtype`` at every byte offset, zero-padding the end of the input."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), dtype, padded, strides=(1,))


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place. The mapping is bijective, so it adds no collisions."""
    hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(29)
    return hashes


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``target_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + target_size, "right")
            ),
        )
        yield slice(start, end)
        start = end


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``target_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the rows of ``left`` and ``right``. Rows must be sets.

    Multiplies the two presence matrices one block of columns at a time to bound memory use.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    common_values = np.intersect1d(
        distinct(left.values), distinct(right.values), assume_unique=True
    )
    if not len(common_values):
        return counts
    width = max(1, MAX_CELLS // max(counts.shape))
    blocks = zip(
        _iter_presence_matrices(left, common_values, width),
        _iter_presence_matrices(right, common_values, width),
        strict=True,
    )
    for left_block, right_block in blocks:
        counts += (left_block @ right_block.T).astype(np.int64)
    return counts


def _iter_presence_matrices(
    sets: RaggedArray, vocabulary: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the binary presence matrix of ``sets`` over a sorted vocabulary, ``width`` columns at a time."""
    columns = np.searchsorted(vocabulary, sets.values)
    in_vocabulary = vocabulary.take(columns, mode="clip") == sets.values
    rows = sets.owners[in_vocabulary]
    columns = columns[in_vocabulary]
    for start in range(0, len(vocabulary), width):
        block = np.zeros((len(sets), min(width, len(vocabulary) - start)), np.float32)
        in_block = (columns >= start) & (columns < start + width)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block
