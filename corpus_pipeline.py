"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but the last return
the ``documents`` columns, with ``n_chars`` recomputed if the text changes; extra input columns are dropped.
All columns are nullable, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.llm.decontamination import find_contamination
from tacit.llm.near_duplicates import drop_near_duplicates
from tacit.llm.personal_data import redact_personal_data
from tacit.llm.quality import apply_quality_rules
from tacit.llm.queries import encode_with_round_trip_check
from tacit.llm.tables import store
from tacit.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop empty, short, repetitive and mostly boilerplate documents."""
    return _apply_clean_text(
        apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows, exact duplicate texts and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. No rows are dropped."""
    return _apply_clean_text(redact_personal_data(docs.select(DOCUMENT_COLUMNS)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, token count, and whether the ids decode back to the original text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output to Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    updated_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return docs.withColumns(updated_columns).select(DOCUMENT_COLUMNS)
