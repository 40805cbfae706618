"""Helpers for ragged arrays stored as flat NumPy arrays with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null lists."""
    return pc.list_value_length(list_array).fill_null(0).to_numpy()


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by the given starts, lengths and step."""
    offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(offsets[-1]) * step
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buf, data_buf = values.buffers()
    return (
        np.frombuffer(
            data_buf,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buf, np.int32)[values.offset],
        ),
        offsets,
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array by splitting `data` at the byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
