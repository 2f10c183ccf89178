"""Varint encoding (seven payload bits per byte) to shrink integer lists that are shuffled repeatedly."""

import numpy as np
import pyarrow as pa

_BYTE_LENGTH_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each 64-bit integer as a varint, with the continuation bit set on every byte but the last."""
    unsigned = values.astype(np.int64).view(np.uint64)
    lengths = np.searchsorted(_BYTE_LENGTH_THRESHOLDS, unsigned, side="right") + 1
    offsets = np.append(0, np.cumsum(lengths))
    shifts = 7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths))
    data = (np.repeat(unsigned, lengths) >> shifts.astype(np.uint64)).astype(
        np.uint8
    ) | 128
    data[offsets[1:] - 1] &= 127
    return _build_binary_array(offsets, pa.py_buffer(data))


def join(encoded: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the varints between each pair of consecutive bounds into one binary value."""
    _, offsets, data = encoded.buffers()
    return _build_binary_array(
        np.frombuffer(offsets, np.int32)[encoded.offset + bounds], data
    )


def split(encoded: pa.Array | pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """Regroup varints into binary values of `lengths` integers each, without decoding. Lengths must be positive."""
    values = encoded.to_pylist()
    last_indices = np.cumsum(lengths) - 1
    offsets, varint_count, byte_count = [[0]], 0, 0
    for value in values:
        end_positions = np.flatnonzero(np.frombuffer(value, np.uint8) < 128)
        start, stop = np.searchsorted(
            last_indices, [varint_count, varint_count + len(end_positions)]
        )
        offsets.append(
            end_positions[last_indices[start:stop] - varint_count] + byte_count + 1
        )
        varint_count = varint_count + len(end_positions)
        byte_count = byte_count + len(value)
    return _build_binary_array(np.concatenate(offsets), pa.py_buffer(b"".join(values)))


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varints into a flat int64 array, preserving their order."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    lengths = np.diff(end_positions, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - offset_from_end] & 127
        )
    return values
