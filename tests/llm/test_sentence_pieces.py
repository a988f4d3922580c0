"""Test the lattice tokenizer against the SentencePiece library for BPE and unigram models."""

import inspect
import random
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tacit.frames import create_local_df
from tacit.llm.piece_lattice import SentencePieceModel
from tacit.llm.queries import PIECE_MODEL_FILE
from tacit.llm.sentence_pieces import decode, encode
from tacit.llm.storage import get_tokenizer_path
from tests.llm.corpora import (
    SYLLABLES,
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))


def assert_equals_library(spark, rows, model, **options):
    reference_tokenizer = SentencePieceProcessor(model_proto=model.proto)
    encoded_df = encode(
        with_dummy_columns(make_documents_df(spark, rows), "ids", "hash", "block"),
        model,
        **options,
    )
    actual = encoded_df.withColumn("text", decode("ids", model)).collect()
    expected = [
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids), reference_tokenizer.decode(ids))
        for doc_id, ids in expected
    )


def test_bpe_encode_and_decode_match_sentencepiece(spark, model, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        inspect.getsource(inspect),
        "  two  spaces ",
        "a\x00b\r\n\t😀𝔘 梦",
        "mark▁inside",
        "<s></s><0x41>",
    ]
    texts += [
        *(" " * n + "x" for n in range(40)),
        *("=" * n for n in range(40)),
        "".join(make_random_text(1, 400).split()),
    ]
    assert_equals_library(
        spark,
        [*enumerate(texts), *make_edge_case_rows("same")],
        model,
        block_bytes=100_000,
    )


def test_unigram_encode_and_decode_match_sentencepiece(spark, tmp_path):
    def serialize_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type=1):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    # Write a model file for a synthetic vocabulary with random scores and no byte-fallback pieces.
    rng = random.Random(1)
    pieces = {
        "▁",
        *"kalomirentush",
        *SYLLABLES,
        *(a + b for a in ["▁", *SYLLABLES] for b in SYLLABLES[::2]),
    }
    proto = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, rng.uniform(-12, -2)) for text in sorted(pieces)
    )
    (tmp_path / "unigram.model").write_bytes(
        proto + serialize_field(3, serialize_field(1, b"identity"))
    )
    unigram_model = SentencePieceModel.load(str(tmp_path / "unigram.model"))
    assert not unigram_model.is_bpe
    assert_equals_library(
        spark,
        [*((n, make_random_text(n, 200)) for n in range(10)), (10, " zzz  kaqq?lo ")],
        unigram_model,
    )


def test_runs_exceeding_max_word_length_round_trip(spark, model):
    rows = [(1, "a" * 100_000), (2, " " * 5000), (3, "梦" * 3000 + "😀" * 3000)]
    encoded_df = encode(make_documents_df(spark, rows), model)
    assert to_row_multiset(encoded_df, "doc_id", decode("ids", model)) == Counter(rows)


def test_decode_skips_null_control_and_out_of_range_ids(spark, model):
    hello_id = model.ids["▁Hello"]
    rows = [None, [], [hello_id, 2, None, -1, 10**6, hello_id], [model.byte_ids[0xFF]]]
    ids_df = create_local_df(spark, [{"ids": ids} for ids in rows], "ids array<int>")
    assert [row[0] for row in ids_df.select(decode("ids", model)).collect()] == [
        "",
        "",
        "Hello Hello",
        "\ufffd",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    assert [
        row.ids for row in encode(make_documents_df(spark, rows), model).collect()
    ] == [[]] * len(rows)
