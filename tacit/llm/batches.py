"""Arrow and NumPy helpers for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Text that a vectorised step takes at once. Its working arrays are a few dozen times as large.
SLICE_BYTES = 1 << 20

# Maps A-Z to a-z, and every other ASCII character but letters and digits to zero.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def iter_row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and end of consecutive runs of rows that hold about ``size`` values, given the rows' offsets."""
    firsts = np.unique(offsets[:-1] // size, return_index=True)[1].tolist()
    return zip(firsts, [*firsts[1:], len(offsets) - 1])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about ``slice_bytes`` of the column ``text``. No row is cut."""
    for batch in batches:
        for first, end in iter_row_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), slice_bytes
        ):
            yield batch.slice(first, end - first)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive ``text_slices``, gathered until they hold ``block_bytes``."""
    block, size = [], 0
    for part in iter_text_slices(batches, min(block_bytes, SLICE_BYTES)):
        block.append(part)
        size += part.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by their end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(nested: pa.ListArray) -> np.ndarray:
    """The offsets of the lists within ``nested.flatten()``. A null list is empty."""
    return lengths_to_offsets(nested.value_lengths().fill_null(0).to_numpy())


def concat_lists_by_offsets(nested: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """The lists between each two offsets, concatenated."""
    return lists(nested.flatten(), list_offsets(nested)[offsets])


def strings_to_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the strings, end to end, and each string's offset in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes cut into strings at the offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of digits, ASCII letters (in lower case) and characters beyond ASCII, as bytes."""
    data, offsets = strings_to_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8)
    inside = data != 0
    joined = np.concatenate([[False], inside[:-1] & inside[1:], [False]])[
        : len(data) + 1
    ]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return lists(
        buffer_to_strings(data[inside], lengths_to_offsets(lasts - starts + 1)),
        np.searchsorted(starts, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    coded = strings.dictionary_encode()
    hashes = pd.util.hash_array(
        coded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return hashes[coded.indices.to_numpy()]


def dictionary_encode_chunks(parts: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of the parts, and for each value of theirs its place among them."""
    coded = pa.chunked_array(parts).dictionary_encode().combine_chunks()
    return coded.dictionary, coded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def compress_integers(values: np.ndarray) -> bytes:
    """Compress 32-bit integers. Bytes of equal significance go together, because the high ones are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_integers(packed: bytes) -> np.ndarray:
    """The inverse of ``pack_integers``."""
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )
