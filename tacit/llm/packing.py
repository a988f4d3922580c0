"""Tokenise documents, pack them into fixed-length training sequences (best-fit decreasing) and write NumPy files.

Each task tokenises its own documents and packs them into shards of bounded size, so no shuffle is needed. A shard
of a few thousand documents already has well under 1% padding (Ding et al., "Fewer truncations", 2024).

The output folder contains two files per shard. ``<shard>.ids.npy`` is a matrix with one sequence per row that
trainers can memory-map. ``<shard>.segments.npz`` has one entry per segment, in row order: ``rows``, the row index;
``resets``, the start column, where position ids restart; ``ends``, the cumulative segment length within the row;
``doc_ids``, valid where ``has_doc_id`` is set; and ``doc_offsets``, the token offset within the document. The Parquet
table ``manifest`` is written last and lists the committed shards, so orphan files from failed tasks are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.llm import batches
from tacit.llm.storage import create_file, open_file
from tacit.llm.tables import text_or_empty

# Pre-tokenisation regex for byte-level BPE. No match crosses the boundary before a word's leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MANIFEST_SCHEMA = "shard string, n_documents long, n_sequences long, n_tokens long"
SEQUENCE_SCHEMA = (
    "shard string, sequence long, input_ids array<int>, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_BATCH = 50_000
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence and shard sizes for the packed output.

    Attributes:
        sequence_length: Number of tokens per sequence.
        shard_bytes: Bytes of input text packed into one shard. Bounds the memory usage of a task.
    """

    sequence_length: int = 2048
    shard_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.shard_bytes < 1:
            raise ValueError("sequence_length and shard_bytes must be positive")


def load_bpe_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def write_packed(
    docs: DataFrame,
    folder: str,
    ranks: dict[bytes, int],
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``) into a new folder on shared storage and return its manifest.

    Every document ends with an EOS token, whose id is the last vocabulary id plus one and is also used for padding.
    A document longer than a sequence is split into full sequences and a remainder that is packed normally; no tokens
    are dropped and no other document is split. Segments of equal length are placed in input order. Null text is
    treated as empty and produces only the EOS token. Null and duplicate ids are kept, other columns are ignored, and
    empty input gives an empty manifest. Shard assignment depends on the partitioning of ``docs``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    write_shards = partial(
        _write_shards, folder, spark.sparkContext.broadcast(ranks), layout
    )
    texts.mapInArrow(write_shards, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a packed folder into a DataFrame with one row per sequence.

    The result has the ``SEQUENCE_SCHEMA`` columns (``cu_seqlens`` starts with 0), plus ``n_tokens``, which excludes
    padding, and ``position_ids``, which restart at 0 in every segment and are 0 for padding.
    """
    shards = (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest").select("shard")
    )
    sequences = shards.repartition(max(1, shards.count())).mapInArrow(
        partial(_read_shards, folder), SEQUENCE_SCHEMA
    )
    cu_seqlens = F.col("cu_seqlens")
    n_tokens = F.element_at("cu_seqlens", -1)
    positions = F.transform(
        "position_resets",
        lambda start, i: F.sequence(F.lit(0), cu_seqlens[i + 1] - start - 1),
    )
    padding = F.array_repeat(F.lit(0), F.size("input_ids") - n_tokens)
    return sequences.withColumns(
        {
            "n_tokens": n_tokens.cast("long"),
            "position_ids": F.concat(F.flatten(positions), padding),
        }
    )


class CapacitySegmentTree:
    """Max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._greatest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items of size 1 to ``capacity``, largest first, and return each item's bin id and offset in that bin."""
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    tree, n_bins = CapacitySegmentTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = tree.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        tree.add(bin_id, remaining - size)
    return bin_ids, offsets


def _write_shards(
    folder: str, ranks: Broadcast, layout: PackingConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )
    for shard_index, block in enumerate(
        batches.iter_text_blocks(rows, layout.shard_bytes)
    ):
        documents = _tokenise([batch["text"] for batch in block], encoding)
        matrix, segments = _pack_sequences(
            documents, layout.sequence_length, encoding.n_vocab
        )
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in block]).take(
            segments.pop("documents")
        )
        segments_buffer = io.BytesIO()
        np.savez(
            segments_buffer,
            **segments,
            doc_ids=doc_ids.fill_null(0),
            has_doc_id=np.array(doc_ids.is_valid()),
        )
        # Add a content hash to the name so task attempts with different row orders don't overwrite each other's files.
        digest = hashlib.sha1(matrix.data)
        digest.update(doc_ids.fill_null(0).to_numpy())
        shard = f"shard-{TaskContext.get().partitionId():06d}-{shard_index:03d}-{digest.hexdigest()[:8]}"
        with create_file(f"{folder}/{shard}.ids.npy") as stream:
            np.save(stream, matrix)
        with create_file(f"{folder}/{shard}.segments.npz") as stream:
            stream.write(segments_buffer.getvalue())
        n_tokens = int((segments["ends"] - segments["resets"]).sum())
        manifest_row = {
            "shard": shard,
            "n_documents": len(documents),
            "n_sequences": len(matrix),
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _tokenise(
    text_chunks: list[pa.Array], encoding: tiktoken.Encoding
) -> list[np.ndarray]:
    """Return the token ids of each text, encoding each distinct word in the shard only once."""
    word_chunks = [_split_before_spaces(texts) for texts in text_chunks]
    unique_words, codes = batches.dictionary_encode_chunks(
        [chunk.flatten() for chunk in word_chunks]
    )
    id_dtype = np.min_scalar_type(max(encoding.n_vocab, 256))
    token_ids = [np.empty(0, id_dtype)]
    token_counts = []
    for start in range(0, len(unique_words), _WORDS_PER_BATCH):
        word_batch = (
            unique_words[start : start + _WORDS_PER_BATCH]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        encoded = list(map(encoding.encode_ordinary, word_batch))
        token_ids.append(np.fromiter(chain.from_iterable(encoded), id_dtype))
        token_counts += map(len, encoded)
    word_tokens = batches.lists(
        np.concatenate(token_ids), batches.lengths_to_offsets(token_counts)
    )

    documents = []
    for offsets in map(batches.list_offsets, word_chunks):
        doc_tokens = batches.concat_lists_by_offsets(
            word_tokens.take(codes[: offsets[-1]]), offsets
        )
        codes = codes[offsets[-1] :]
        documents += np.split(
            doc_tokens.flatten().to_numpy(), batches.list_offsets(doc_tokens)[1:-1]
        )
    return documents


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is guaranteed to start a word."""
    data, offsets = batches.strings_to_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(0, len(data) - 1)] = (
        data[:-1] == ord(" ")
    ) & ~_MAY_START_WHITESPACE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return batches.lists(
        batches.buffer_to_strings(data, boundaries),
        np.searchsorted(boundaries, offsets),
    )


def _pack_sequences(
    documents: list[np.ndarray], seq_len: int, eos_id: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack tokenised documents and return the sequence matrix and its segment metadata in row order."""
    doc_lengths = np.array([len(token_ids) + 1 for token_ids in documents])
    segment_counts = -(-doc_lengths // seq_len)
    doc_indices = np.repeat(np.arange(len(documents)), segment_counts)
    doc_offsets = (
        np.arange(len(doc_indices))
        - batches.lengths_to_offsets(segment_counts)[doc_indices]
    ) * seq_len
    sizes = np.minimum(seq_len, doc_lengths[doc_indices] - doc_offsets)
    rows, resets = best_fit_decreasing(sizes, seq_len)
    matrix = np.full((rows.max() + 1, seq_len), eos_id, documents[0].dtype)
    for doc_index, start, row, reset in zip(
        doc_indices.tolist(), doc_offsets.tolist(), rows.tolist(), resets.tolist()
    ):
        token_ids = documents[doc_index][start : start + seq_len]
        matrix[row, reset : reset + len(token_ids)] = token_ids
    order = np.lexsort((resets, rows))
    segments = {
        "rows": rows,
        "resets": resets,
        "ends": resets + sizes,
        "documents": doc_indices,
        "doc_offsets": doc_offsets,
    }
    return matrix, {name: values[order] for name, values in segments.items()}


def _read_shards(
    folder: str, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch["shard"].to_pylist() for batch in rows):
        with open_file(f"{folder}/{shard}.ids.npy") as ids_file, open_file(
            f"{folder}/{shard}.segments.npz"
        ) as segments_file:
            matrix, segments = np.load(ids_file), dict(
                np.load(io.BytesIO(segments_file.read()))
            )
        n_sequences, seq_len = matrix.shape
        offsets = np.searchsorted(segments["rows"], np.arange(n_sequences + 1))
        cu_seqlens = np.insert(segments["ends"], offsets[:-1], 0).astype(np.int32)
        segment_columns = {
            "cu_seqlens": batches.lists(
                cu_seqlens, offsets + np.arange(n_sequences + 1)
            ),
            "position_resets": batches.lists(
                segments["resets"].astype(np.int32), offsets
            ),
            "doc_ids": batches.lists(
                pa.array(segments["doc_ids"], mask=~segments["has_doc_id"]), offsets
            ),
            "doc_offsets": batches.lists(segments["doc_offsets"], offsets),
        }
        for start, end in batches.iter_row_ranges(
            np.arange(n_sequences + 1) * seq_len, _TOKENS_PER_BATCH
        ):
            input_ids = batches.lists(
                matrix[start:end].ravel().astype(np.int32),
                np.arange(end - start + 1) * seq_len,
            )
            columns = {
                "shard": pa.repeat(shard, end - start),
                "sequence": np.arange(start, end),
                "input_ids": input_ids,
            }
            yield pa.record_batch(
                columns
                | {name: values[start:end] for name, values in segment_columns.items()}
            )
