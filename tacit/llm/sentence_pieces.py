"""Corpus-scale SentencePiece encoding and decoding.

Text is pre-tokenized into *words* by splitting between any two characters that are never adjacent in a piece, usually
before a space or punctuation mark. Only distinct words go through the lattice search in ``piece_lattice``.

Each task dictionary-encodes its documents into *blocks*: a vocabulary, and the text as indices into it. Blocks are
written to a bucketed table and never shuffled. Only their vocabularies are shuffled, as one *packet* per block and
shard, to the task that encodes that shard, and the ids are joined back. Each word is sent once per block, regardless
of its frequency.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tacit.joins import write_bucketed
from tacit.llm import batches
from tacit.llm.piece_lattice import (
    ID_LIMIT,
    WORD_LIMIT,
    SentencePieceModel,
    find_best_paths,
)
from tacit.llm.tables import text_or_empty
from tacit.session import get_parallelism

# SentencePiece's whitespace marker and the decoded text of the unknown id.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Each group of up to this many blocks shares this many shards, so a shard holds about as many words as one block.
NUM_SHARDS = 256

_BLOCK_SCHEMA = "doc_ids array<long>, hashes array<long>, word_counts binary, codes binary, packets array<string>"
_VALUES_PER_BATCH = 200_000


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    block_bytes: int = 32 << 20,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into ``doc_id``, piece ``ids`` and ``text_hash`` (``xxhash64``) per row.

    The ids match SentencePiece's, without BOS and EOS tokens. Words over ``WORD_LIMIT`` characters are split at that
    length; their ids may differ near the splits but still decode to the same word. Null text is treated as empty and
    has no ids. Document ids may be null or non-unique, other columns are ignored, and empty input returns no rows.
    ``block_bytes`` limits how much text a task holds at once. If ``decoded`` is true, a ``decoded`` column holds the
    result of ``decode`` on the ids, which is cheaper than passing them to Python a second time.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    text = text_or_empty()
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("hash"), text.alias("text")
    )
    blocks = texts.mapInArrow(partial(_make_blocks, shared, block_bytes), _BLOCK_SCHEMA)
    blocks = write_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        ["block"],
        get_parallelism(spark),
    )
    block_count = blocks.count()

    block_group = F.pmod(
        F.xxhash64("block"), F.lit(max(1, math.ceil(block_count / NUM_SHARDS)))
    )
    packets = blocks.select(
        "block", F.posexplode("packets").alias("slot", "packet")
    ).dropna(subset="packet")
    packets = packets.select(
        (block_group * NUM_SHARDS + F.col("slot")).alias("shard"), "block", "packet"
    )
    packets = packets.repartition(max(get_parallelism(spark), 4 * block_count), "shard")
    words = packets.select(
        F.col("shard").alias("of_shard"),
        F.explode(F.split("packet", " ")).alias("word"),
    )
    paths = find_best_paths(words.distinct(), model)

    def encode_shard(shard_packets: pa.Table, shard_paths: pa.Table) -> pa.Table:
        return _encode_packets(shard_packets, shard_paths, shared.value)

    encoded_packets = packets.groupBy("shard").cogroup(paths.groupBy("of_shard"))
    encoded_packets = encoded_packets.applyInArrow(
        encode_shard, "block long, shard long, counts binary, ids binary"
    )
    encoded_packets = encoded_packets.groupBy("block").agg(
        F.collect_list(F.struct("shard", "counts", "ids")).alias("answers")
    )
    encoded_blocks = (
        blocks.drop("packets").hint("merge").join(encoded_packets, "block", "left")
    )
    schema = "doc_id long, ids array<int>, text_hash long" + (
        ", decoded string" if decoded else ""
    )
    return encoded_blocks.mapInArrow(
        partial(_assemble_documents, _make_decoder(model) if decoded else None), schema
    )


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of piece ids to text. Ids from ``encode`` decode to the text as normalised by the model.

    As in SentencePiece, ``▁`` decodes to a space and invalid UTF-8 bytes decode to U+FFFD. Control ids, null
    ids and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    return F.arrow_udf(_make_decoder(model), "string")(ids)


def _make_decoder(model: SentencePieceModel) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of piece ids to strings."""
    empty_id = len(model.lengths)
    surface_forms = [b""] * (empty_id + 1)
    surface_forms[model.unknown_id] = UNKNOWN_TEXT.encode()
    for byte, piece_id in enumerate(model.byte_ids):
        surface_forms[piece_id] = bytes([byte])
    strip_leading_space = np.zeros(len(surface_forms), bool)
    adds_dummy_prefix = (
        SentencePieceProcessor(model_proto=model.proto)
        .normalize("a")
        .startswith(SPACE_MARKER)
    )
    for piece, piece_id in model.ids.items():
        surface_forms[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        strip_leading_space[piece_id] = adds_dummy_prefix and piece.startswith(
            SPACE_MARKER
        )
    lookup_table = pa.array(surface_forms)

    def decode_ids(rows: pa.Array) -> pa.Array:
        texts = []
        for start, end in batches.iter_row_ranges(
            batches.list_offsets(rows), _VALUES_PER_BATCH
        ):
            flat_ids, offsets = rows[start:end].flatten().fill_null(
                -1
            ).to_numpy(), batches.list_offsets(rows[start:end])
            flat_ids = np.append(
                np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id),
                empty_id,
            )
            data, byte_offsets = batches.strings_to_buffer(lookup_table.take(flat_ids))
            text_starts = (
                byte_offsets[offsets[:-1]] + strip_leading_space[flat_ids[offsets[:-1]]]
            )
            texts += [
                data[a:b].tobytes().decode(errors="replace")
                for a, b in zip(text_starts, byte_offsets[offsets[1:]])
            ]
        return pa.array(texts, pa.string())

    return decode_ids


def _make_blocks(
    shared: Broadcast, block_bytes: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from map(
        partial(_build_block_row, _make_splitter(shared.value)),
        batches.iter_text_blocks(rows, block_bytes),
    )
    # The Python worker is reused, and its later tasks need far less memory.
    pa.default_memory_pool().release_unused()


def _build_block_row(
    split: Callable[[pa.Array], pa.ListArray], block: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Dictionary-encode a block as one row, with the vocabulary sorted by shard into space-separated packets."""
    words = [split(batch["text"]) for batch in block]
    vocabulary, codes = batches.dictionary_encode_chunks(
        [chunk.flatten() for chunk in words]
    )
    slots = batches.hash_strings(vocabulary) % np.uint64(NUM_SHARDS)
    sort_keys = [("slot", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"slot": slots, "word": vocabulary}), sort_keys
    ).to_numpy()
    shards = batches.lists(
        vocabulary.take(order), np.searchsorted(slots[order], np.arange(NUM_SHARDS + 1))
    )
    packets = pc.if_else(
        pc.greater(shards.value_lengths(), 0), pc.binary_join(shards, " "), None
    )
    inverse_order = np.argsort(order).astype(np.int32)
    return pa.record_batch(
        {
            "doc_ids": _as_single_list(
                pa.concat_arrays([batch["doc_id"] for batch in block])
            ),
            "hashes": _as_single_list(
                pa.concat_arrays([batch["hash"] for batch in block])
            ),
            "word_counts": [
                batches.compress_integers(
                    np.concatenate([chunk.value_lengths() for chunk in words])
                )
            ],
            "codes": [batches.compress_integers(inverse_order[codes])],
            "packets": _as_single_list(packets),
        }
    )


def _as_single_list(values: pa.Array) -> pa.ListArray:
    return batches.lists(values, np.array([0, len(values)]))


def _make_splitter(model: SentencePieceModel) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that normalises texts and splits them into words."""
    normaliser = SentencePieceProcessor(model_proto=model.proto)
    alphabet = {
        character: index
        for index, character in enumerate(set("".join(model.ids)), start=1)
    }
    index_by_code_point = np.zeros(sys.maxunicode + 1, np.int32)
    index_by_code_point[list(map(ord, alphabet))] = list(alphabet.values())
    can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
    for left, right in {pair for piece in model.ids for pair in zip(piece, piece[1:])}:
        can_merge[alphabet[left], alphabet[right]] = True
    if not model.byte_ids:
        unknown_indices = [
            0,
            *(
                index
                for character, index in alphabet.items()
                if character not in model.ids
            ),
        ]
        can_merge[np.ix_(unknown_indices, unknown_indices)] = True

    def split(texts: pa.Array) -> pa.ListArray:
        normalised = [normaliser.normalize(text) for text in texts.to_pylist()]
        data, offsets = batches.strings_to_buffer(pa.array(normalised, pa.string()))
        char_indices = index_by_code_point.take(
            np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_boundary = np.ones(len(char_offsets), bool)
        is_boundary[1:-1] = ~can_merge.take(
            char_indices[:-1] * len(can_merge) + char_indices[1:]
        )
        is_boundary[char_offsets.searchsorted(offsets)] = True
        boundaries = np.flatnonzero(is_boundary)
        for long_word in np.flatnonzero(np.diff(boundaries) > WORD_LIMIT):
            is_boundary[
                boundaries[long_word] : boundaries[long_word + 1] : WORD_LIMIT
            ] = True
        boundaries = char_offsets.compress(is_boundary)
        return batches.lists(
            batches.buffer_to_strings(data, boundaries).view(pa.string()),
            boundaries.searchsorted(offsets),
        )

    return split


def _encode_packets(
    packets: pa.Table, paths: pa.Table, model: SentencePieceModel
) -> pa.Table:
    """Return the piece ids and per-word id counts for each packet in one shard."""
    packet_words = pc.split_pattern(packets["packet"].combine_chunks(), " ")
    words, codes = batches.dictionary_encode_chunks([packet_words.flatten()])
    steps = (
        paths["steps"]
        .combine_chunks()
        .take(pc.index_in(words, paths["word"].combine_chunks()))
    )
    word_encodings = _encode_words(words, steps, model)
    offsets = batches.list_offsets(packet_words)
    encoded_packets = [
        word_encodings.take(codes[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    counts = [
        batches.compress_integers(packet.value_lengths().to_numpy())
        for packet in encoded_packets
    ]
    ids = [
        batches.compress_integers(packet.flatten().to_numpy())
        for packet in encoded_packets
    ]
    return pa.table(
        {
            "block": packets["block"],
            "shard": packets["shard"],
            "counts": counts,
            "ids": ids,
        }
    )


def _encode_words(
    words: pa.Array, steps: pa.ListArray, model: SentencePieceModel
) -> pa.ListArray:
    """Encode each word from its outermost lattice steps, filling gaps with character ids or byte fallback ids."""
    code_points = np.frombuffer(
        batches.strings_to_buffer(words)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = batches.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    alphabet, lookup_indices = np.unique(code_points, return_inverse=True)
    char_encodings = [
        _encode_character(chr(code_point), model) for code_point in alphabet.tolist()
    ]
    is_unknown = np.array([ids == [model.unknown_id] for ids in char_encodings], bool)[
        lookup_indices
    ]

    positions, piece_ids = np.divmod(steps.flatten().to_numpy(), ID_LIMIT)
    starts = positions % WORD_LIMIT + np.repeat(
        offsets[:-1], np.diff(batches.list_offsets(steps))
    )
    ends = np.zeros(len(code_points), np.int64)
    np.maximum.at(ends, starts, starts + model.lengths[piece_ids])
    longest_steps = np.flatnonzero(starts + model.lengths[piece_ids] == ends[starts])
    lookup_indices[starts[longest_steps]] = len(char_encodings) + longest_steps
    remaining_chars = np.maximum.accumulate(ends) - np.arange(len(code_points))
    is_unknown &= remaining_chars < 1
    is_continuation = np.roll(remaining_chars > 1, 1) | is_unknown & np.roll(
        is_unknown, 1
    )
    is_continuation[offsets[:-1]] = False

    step_encodings = batches.lists(
        piece_ids.astype(np.int32), np.arange(len(piece_ids) + 1)
    )
    lookup_table = pa.concat_arrays(
        [pa.array(char_encodings, pa.list_(pa.int32())), step_encodings]
    )
    return batches.concat_lists_by_offsets(
        lookup_table.take(lookup_indices[~is_continuation]),
        batches.lengths_to_offsets(~is_continuation)[offsets],
    )


def _encode_character(character: str, model: SentencePieceModel) -> list[int]:
    if character in model.ids or not model.byte_ids:
        return [model.ids.get(character, model.unknown_id)]
    return [model.byte_ids[byte] for byte in character.encode()]


def _assemble_documents(
    decoder: Callable | None, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each block's word codes with piece ids and yield one row per document."""
    for batch in blocks:
        for row in range(batch.num_rows):
            encoded_packets = sorted(
                batch["answers"][row].as_py() or [], key=lambda packet: packet["shard"]
            )
            ids, counts = (
                np.concatenate(
                    [
                        np.empty(0, np.int32),
                        *(
                            batches.decompress_integers(packet[name])
                            for packet in encoded_packets
                        ),
                    ]
                )
                for name in ("ids", "counts")
            )
            word_encodings = batches.lists(ids, batches.lengths_to_offsets(counts))
            codes, word_counts = (
                batches.decompress_integers(batch[name][row].as_py())
                for name in ("codes", "word_counts")
            )
            doc_ids = batch["doc_ids"][row].values
            hashes = batch["hashes"][row].values
            offsets = batches.lengths_to_offsets(word_counts)
            for start, end in batches.iter_row_ranges(offsets, _VALUES_PER_BATCH):
                encoded_words = word_encodings.take(
                    codes[offsets[start] : offsets[end]]
                )
                encoded_docs = batches.concat_lists_by_offsets(
                    encoded_words, offsets[start : end + 1] - offsets[start]
                )
                columns = {
                    "doc_id": doc_ids[start:end],
                    "ids": encoded_docs,
                    "text_hash": hashes[start:end],
                }
                yield pa.record_batch(
                    columns | ({"decoded": decoder(encoded_docs)} if decoder else {})
                )
