"""NumPy helpers for executor-side code.

A *ragged* array is a flat array of values and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, fill_value: int = 0) -> np.ndarray:
    """Convert an Arrow list column to a matrix, padding short rows with ``fill_value``."""
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of nonzero entries. NumPy is much faster on a flat array."""
    return np.divmod(np.flatnonzero(matrix), max(1, matrix.shape[1]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged view of the bytes in an Arrow string column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def derive_keys(seed: int, count: int) -> np.ndarray:
    """Derive ``count`` pseudorandom 64-bit keys deterministically from ``seed``."""
    return mix64(
        mix64(np.array([seed % 2**64], np.uint64)) + np.arange(count, dtype=np.uint64)
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of linked rows, labeling each component by its minimum row index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
