"""Vectorized encoding and decoding of binary columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.kernels.ragged import counts_to_offsets, concat_ranges


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's data buffer and value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, valid: np.ndarray | None = None
) -> pa.Array:
    """Build a binary column from a ``data`` buffer and byte ``offsets``."""
    bitmap = (
        None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
    )
    buffers = [
        bitmap,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges of ``data`` into a binary column."""
    if (starts + sizes > len(data)).any():
        raise IndexError("a value ends outside its buffer")
    return from_buffers(data[concat_ranges(starts, sizes)], counts_to_offsets(sizes))


def scatter_to_rows(values: pa.Array, row_idx: np.ndarray, n_rows: int) -> pa.Array:
    """Scatter values to the given row indices, leaving other rows null. Duplicate indices keep the last value."""
    source_idx = np.full(n_rows, -1)
    source_idx[row_idx] = np.arange(len(row_idx))
    return values.take(pa.array(source_idx, mask=source_idx < 0))


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``k`` is the ``dtype`` value at byte offset ``k``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def encode_fixed_width(values: np.ndarray, dtype: str) -> pa.Array:
    """Encode each number as a fixed-width binary value of ``dtype``."""
    return from_buffers(
        values.astype(dtype), np.arange(len(values) + 1) * np.dtype(dtype).itemsize
    )


def join(*columns: pa.Array | bytes) -> pa.Array:
    """Concatenate columns and constants element-wise. The result is null where any input is null."""
    return pc.binary_join_element_wise(*columns, b"")


def concat_by_counts(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate ``counts[k]`` consecutive values into each output row ``k``."""
    data, offsets = to_buffers(values)
    return from_buffers(data, offsets[counts_to_offsets(counts)])


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each unsigned integer as a base-128 varint."""
    values = np.asarray(values).astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    shifts = range(7, int(values.max(initial=0)).bit_length(), 7)
    for shift in shifts:
        sizes += values >= 1 << shift
    offsets = counts_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    for _ in range(len(shifts) + 1):
        data[positions] = values.astype(np.uint8) | 0x80
        pending_idx = np.flatnonzero(values > 0x7F)
        values = values[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    data[offsets[1:] - 1] &= 0x7F
    return from_buffers(data, offsets)


def pack_varints(values: np.ndarray) -> bytes:
    return to_buffers(encode_varints(values))[0].tobytes()


def unpack_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a buffer of packed varints, returning the values and their start offsets."""
    starts = np.flatnonzero(np.append(True, data < 0x80))[:-1]
    current_bytes = data[starts]
    values = (current_bytes & 0x7F).astype(np.int64)
    pending_idx = np.flatnonzero(current_bytes >= 0x80)
    for byte_idx in range(1, 10):
        if not len(pending_idx):
            break
        current_bytes = data[starts[pending_idx] + byte_idx]
        values[pending_idx] |= (current_bytes & 0x7F).astype(np.int64) << 7 * byte_idx
        pending_idx = pending_idx[current_bytes >= 0x80]
    return values, starts


def read_varints(
    data: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one varint at each position, returning the values and the next read positions."""
    values, positions, pending_idx = (
        np.zeros(len(positions), np.int64),
        positions.copy(),
        np.arange(len(positions)),
    )
    for shift in range(0, 70, 7):
        current_bytes = data[positions[pending_idx]]
        values[pending_idx] |= (current_bytes & 0x7F).astype(np.int64) << shift
        positions[pending_idx] += 1
        if not len(pending_idx := pending_idx[current_bytes >= 0x80]):
            break
    return values, positions


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def unzigzag(values: np.ndarray | int) -> np.ndarray | int:
    return (values >> 1) ^ -(values & 1)
