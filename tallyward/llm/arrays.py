"""Helpers for ragged arrays, stored as a flat NumPy array of values plus per-row lengths."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values of each row. Empty rows sum to zero."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    sums = np.zeros(len(lengths), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def bounded_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices with a total weight of at most ``limit`` each.

    A row that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(weights)
    slices = []
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        slices.append(slice(start, stop))
        start = stop
    return slices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, np.ascontiguousarray(data), strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may have any length."""
    blocks = sliding_view(np.concatenate([data, np.zeros(8, np.uint8)]), "<u8")
    sums = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = blocks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
    tail_blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8)
    ]
    sums[long_spans] += row_sums(
        mix64(tail_blocks + tail_offsets.astype(np.uint64) * GOLDEN_GAMMA), tail_counts
    )
    return mix64(sums + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and element lengths of a string or binary array without nulls."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    offsets = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", strings.offset + len(strings) + 1
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def strings_from_bytes(
    data: np.ndarray, lengths: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Inverse of :func:`strings_to_bytes`. ``dtype`` defaults to ``string``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype or pa.string(), len(lengths), buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a list array. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def lists_from(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
