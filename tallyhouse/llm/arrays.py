"""Executor-side helpers for ragged arrays, stored as a flat value array plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values as raw bytes, which Spark transfers without per-element work."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def factorize_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank non-negative codes, returning one index per distinct value and each code's rank.

    If a code and its index fit in one integer, they are packed and sorted together, which is much
    faster than ``argsort``.
    """
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits < 64:
        packed = np.sort(codes << index_bits | np.arange(len(codes)))
        order = packed & (1 << index_bits) - 1
        sorted_codes = packed >> index_bits
    else:
        order = np.argsort(codes)
        sorted_codes = codes[order]
    is_group_start = np.diff(sorted_codes, prepend=-1) != 0
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.cumsum(is_group_start) - 1
    return order.compress(is_group_start), ranks


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
