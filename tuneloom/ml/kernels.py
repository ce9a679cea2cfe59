"""Conversions between Arrow columns and NumPy matrices, for code that runs inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CODE_DTYPE = np.dtype(np.uint8)
BLOCK_SCHEMA = "block binary"

# Tasks slice their batches so that no intermediate matrix has more cells than this.
MAX_MATRIX_CELLS = 2**22


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """View a non-empty Arrow array of equal-length lists as a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each feature value to a one-byte bin index: the number of sorted ``edges`` below it."""
    bins = [
        np.searchsorted(thresholds, column)
        for thresholds, column in zip(edges, features.T)
    ]
    return np.column_stack(bins).astype(CODE_DTYPE)


def pack_codes(codes: np.ndarray) -> pa.Array:
    """Encode each row of bin codes as one binary value."""
    row_type = pa.binary(codes.shape[1] * CODE_DTYPE.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(codes), [None, pa.py_buffer(codes.tobytes())]
    )
    return rows.cast(pa.binary())


def unpack_codes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary values into a matrix of bin codes. Inverse of :func:`pack_codes`."""
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, CODE_DTYPE).reshape(len(packed), -1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``MAX_MATRIX_CELLS`` cells, but at least one row."""
    step = max(1, MAX_MATRIX_CELLS // cells_per_row)
    for batch in batches:
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that all but the last have exactly ``batch_size`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, batch_size - n_rows))
            batch = batch.slice(len(buffer[-1]))
            n_rows = n_rows + len(buffer[-1])
            if n_rows == batch_size:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, n_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def pack(*arrays: np.ndarray, compress: bool = True) -> bytes:
    """Serialize arrays into one value of a temporary column, avoiding Spark's per-row overhead."""
    payload = pickle.dumps(arrays, protocol=5)
    if not compress:
        return bytes(8) + payload
    return len(payload).to_bytes(8, "little") + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpack(value: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    """Deserialize the arrays in a binary value. Inverse of :func:`pack`."""
    buffer = memoryview(value.as_buffer())
    size = int.from_bytes(buffer[:8], "little")
    return pickle.loads(pa.decompress(buffer[8:], size, "zstd") if size else buffer[8:])


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the deserialized arrays for each value in the ``block`` column."""
    return (unpack(value) for batch in batches for value in batch["block"])


def narrow(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max())), order="C")


def mix_seeds(seeds: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive independent 64-bit values from seeds and salts using SplitMix64 mixing."""
    values = seeds + (np.array(salts, np.uint64, ndmin=1) + 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
