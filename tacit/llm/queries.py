"""Queries that run each corpus operator, with default parameters, on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    sentence_pieces,
    url_filter,
    warc,
)
from tacit.llm.piece_lattice import SentencePieceModel
from tacit.llm.storage import get_tokenizer_path
from tacit.session import new_scratch_path
from tacit.sources.tables import read_table

# Default vocabulary files, relative to TOKENIZER_DIR.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, removed boilerplate counts, and quality filter result."""
    evaluated = quality.apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *quality.STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, and highest match similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the counted spans, and all spans as ``kind:start:end``."""
    kinds = [detector.kind for detector in personal_data.PII_DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return personal_data.redact_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id and the size of each document's cluster of exact and near duplicates."""
    grouped = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return grouped.select("doc_id", "class_id", "class_size", "is_duplicate")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeated 400-byte substrings, and a digest of what remains."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, mention and notice labels, and best containment score."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("phrases.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_with_round_trip_check(read_table(spark, data_dir, "documents"))


def encode_with_round_trip_check(
    docs: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Encode and decode ``docs``, returning ``doc_id``, ``n_tokens``, ``ids`` and a ``round_trip`` success flag."""
    model = SentencePieceModel.load(model_path or get_tokenizer_path(PIECE_MODEL_FILE))
    encoded = sentence_pieces.encode(docs, model, decoded=True)
    round_trip = F.xxhash64("decoded") == F.col("text_hash")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into NumPy shards in scratch storage and read back one row per training sequence."""
    output_dir = new_scratch_path(spark, "packed")
    ranks = packing.load_bpe_ranks(get_tokenizer_path(BPE_RANKS_FILE))
    packing.write_packed(read_table(spark, data_dir, "documents"), output_dir, ranks)
    return packing.read_packed(spark, output_dir).drop("position_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch storage, then look up each page's record by URL in the index."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir)
    records = warc.fetch_records(pages, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL by rule, falling back to a classifier trained on ``labelled_urls``."""
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled_urls)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
