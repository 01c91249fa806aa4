"""Ragged array helpers for NumPy and Arrow. Segment ``i`` always spans ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of segments totalling at most ``max_size``. An oversized segment gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of ``data``, of any dtype, to an Arrow binary array."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert the segments of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of UTF-8 texts and the offsets of each text."""
    data, offsets = flatten_bytes(texts)
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, offsets - np.searchsorted(continuation_indices, offsets)
