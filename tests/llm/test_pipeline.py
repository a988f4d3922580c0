"""Test the corpus pipeline on synthetic documents that either trigger one stage or pass through all unchanged."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tacit.llm.queries import PIECE_MODEL_FILE
from tacit.llm.storage import get_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS, make_benchmark_df


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_benchmark_df(spark).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    clean_texts = {n: make_random_text(n, 60) for n in range(6)} | {
        6: make_random_text(6, 20_000),
        9004: make_random_text("odd", 30),
    }
    rows = [(n, f"Accept all cookies\n{clean_texts[n]}") for n in range(5)] + [
        (5, clean_texts[5], None),
        (6, clean_texts[6]),
    ]
    rows += [
        (10, "buy now and save " * 20),
        (11, clean_texts[5]),
        (12, apply_random_edits(clean_texts[6], 1, 100)),
    ]
    rows += [
        (13, f"{make_random_text(13, 50)} {BENCHMARK_ITEMS[2][1]}"),
        (14, f"{make_random_text(14, 50)} me@example.org"),
        *make_edge_case_rows(clean_texts[9004]),
    ]
    docs_df = with_dummy_columns(
        make_documents_df(spark, rows),
        "kept",
        "clean_text",
        "contaminated",
        "spans",
        "ids",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    result = corpus_pipeline.run(spark, data_dir).collect()
    expected = clean_texts | {14: f"{make_random_text(14, 50)} [EMAIL]"}
    assert sorted(
        (row.doc_id, reference_tokenizer.decode(row.ids)) for row in result
    ) == sorted(expected.items())
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in result)


def test_stages_preserve_document_schema_on_empty_input(spark, data_dir):
    docs_df = make_documents_df(spark, [])
    *filtered_dfs, encoded_df = (
        stage(spark, with_dummy_columns(docs_df, "kept"), data_dir)
        for _, stage in corpus_pipeline.STAGES
    )
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * 4
    assert [df.collect() for df in (*filtered_dfs, encoded_df)] == [[]] * 5
