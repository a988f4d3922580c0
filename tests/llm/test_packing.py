"""Test sequence packing against a linear best-fit search and verify a lossless write/read round trip."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tacit.llm import packing
from tacit.llm.queries import BPE_RANKS_FILE
from tacit.llm.storage import get_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return packing.load_bpe_ranks(get_tokenizer_path(BPE_RANKS_FILE))


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), min_size=1)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in bin_loads if load + size <= capacity]
        bin_loads.append(
            size
            + (
                bin_loads.pop(bin_loads.index(max(feasible_loads)))
                if feasible_loads
                else 0
            )
        )
    bin_ids, offsets = packing.best_fit_decreasing(np.array(sizes), capacity)
    assert sorted(np.bincount(bin_ids, sizes)) == sorted(bin_loads)
    occupied_slots = {
        (bin_id, offset + i)
        for bin_id, offset, size in zip(bin_ids, offsets, sizes)
        for i in range(size)
    }
    assert (
        len(occupied_slots) == sum(sizes)
        and max(slot for _, slot in occupied_slots) < capacity
    )


def test_round_trip_preserves_all_tokens(spark, ranks, tmp_path):
    texts = [make_random_text(n, n % 50) for n in range(200)] + [
        make_random_text("long", 5000),
        " x" * 63,
        " x" * 64,
    ]
    texts += [
        "it's  a\n b \n\nc \u00a0d \u2003e —f 12 3 😀 <|endoftext|> ",
        "ends in a space ",
        "next",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows("twice")]
    docs_df = with_dummy_columns(make_documents_df(spark, rows), "shard", "input_ids")
    manifest = packing.write_packed(
        docs_df, str(tmp_path), ranks, packing.PackingConfig(64, 10_000)
    ).collect()
    assert len(manifest) > 3 and sum(shard.n_documents for shard in manifest) == len(
        rows
    )

    segments = Counter()
    sequences_by_shard = defaultdict(dict)
    for row in packing.read_packed(spark, str(tmp_path)).collect():
        sequences_by_shard[row.shard][row.sequence] = row.input_ids
        assert row.position_resets == row.cu_seqlens[:-1] and set(
            row.input_ids[row.n_tokens :]
        ) <= {len(ranks)}
        for doc_id, offset, start, end in zip(
            row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert row.position_ids[start:end] == list(range(end - start))
            segments[doc_id, offset, tuple(row.input_ids[start:end])] += 1
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenized_docs = [
        (doc_id, (*reference_tokenizer.encode_ordinary(text or ""), len(ranks)))
        for doc_id, text in rows
    ]
    assert segments == Counter(
        (doc_id, offset, ids[offset : offset + 64])
        for doc_id, ids in tokenized_docs
        for offset in range(0, len(ids), 64)
    )
    assert sum(shard.n_tokens for shard in manifest) > 0.95 * 64 * sum(
        shard.n_sequences for shard in manifest
    )
    for shard in manifest:
        matrix = np.load(tmp_path / f"{shard.shard}.ids.npy", mmap_mode="r")
        assert (
            matrix.dtype == np.uint16
            and dict(enumerate(matrix.tolist())) == sequences_by_shard[shard.shard]
        )


def test_empty_input_produces_no_sequences(spark, ranks, tmp_path):
    assert (
        packing.write_packed(
            make_documents_df(spark, []), str(tmp_path), ranks
        ).collect()
        == []
    )
    assert packing.read_packed(spark, str(tmp_path)).collect() == []


def test_shard_of_empty_texts_contains_eos_tokens(spark, ranks, tmp_path):
    packing.write_packed(
        make_documents_df(spark, [(1, None), (None, "")], 1), str(tmp_path), ranks
    )
    assert packing.read_packed(spark, str(tmp_path)).first().cu_seqlens == [0, 1, 2]
