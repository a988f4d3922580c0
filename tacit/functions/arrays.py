"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix with one row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vector_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def find_indices(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The index of each id in ``among``, or -1."""
    return pc.index_in(ids, value_set=pa.array(among)).fill_null(-1).to_numpy()


def deduplicate_rows(table: pa.Table) -> pa.Table:
    """Each row of a table once."""
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_bound)


def pack_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose n-th cell holds ``values[bounds[n]:bounds[n + 1]]``."""
    offsets = bounds.astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_cells(cells: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """The values of all packed cells, end to end. Null cells hold none."""
    pieces = unpack_chunks(cells, dtype)
    return (
        pieces[0] if len(pieces) == 1 else np.concatenate([np.empty(0, dtype), *pieces])
    )


def unpack_chunks(cells: pa.ChunkedArray, dtype: type = np.float64) -> list[np.ndarray]:
    """The same values without a copy: one read-only array for each chunk that has some."""
    pieces = []
    for chunk in cells.chunks:
        if chunk.null_count < len(chunk):
            _, offsets, values = chunk.buffers()
            width = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
            start, stop = np.frombuffer(offsets, width, chunk.offset + len(chunk) + 1)[
                [chunk.offset, -1]
            ]
            pieces.append(
                np.frombuffer(memoryview(values or b"").toreadonly()[start:stop], dtype)
            )
    return pieces


def take_rows(pieces: Sequence[np.ndarray], places: np.ndarray) -> np.ndarray:
    """The rows at these places among the pieces laid end to end."""
    rows = pieces[0].take(places, axis=0, mode="clip")
    start = len(pieces[0])
    for piece in pieces[1:]:
        inside = (places >= start) & (places < start + len(piece))
        rows[inside] = piece.take(places[inside] - start, axis=0)
        start += len(piece)
    return rows


def sorted_distinct(pieces: Iterable[np.ndarray], most: int) -> np.ndarray:
    """The distinct integers of the pieces, ascending. Those hold at ``most`` so many and are read one by one."""
    values, count = np.empty(most, np.int64), 0
    for piece in pieces:
        values[count : count + len(piece)] = piece
        count += len(piece)
    values = values[:count]
    values.sort()
    is_first = np.ones(count, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values if is_first.all() else values[is_first]


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Several arrays, with their shapes and types, as one binary value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def deserialize_arrays(value: bytes) -> Iterator[np.ndarray]:
    """The arrays that ``dump_arrays`` was given."""
    stream = io.BytesIO(value)
    while stream.tell() < len(value):
        yield np.load(stream)
