"""Quality filters for repetition within a document and for boilerplate lines repeated across a host's documents.

Only built-in Spark functions are used. Lines are counted by hash, so their text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.joins import skew_join, unique_column_name
from tacit.llm.tables import (
    ROW_KEY,
    annotate_documents,
    evaluate_once,
    store,
    total,
    text_or_empty,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    Attributes:
        line_documents: A line must appear in more than this many of a host's documents to be boilerplate.
        line_share: A line must also appear in more than this fraction of the host's documents to be boilerplate.
        min_words: Minimum word count of a document, both before and after boilerplate removal.
        min_remaining_share: Minimum fraction of a document's words that must remain after boilerplate removal.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
    """

    line_documents: int = 3
    line_share: float = 0.01
    min_words: int = 10
    min_remaining_share: float = 0.3
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add text statistics and quality flags to every row of ``docs`` (``doc_id``, ``text`` and ``host_col``).

    Adds these columns, overwriting input columns of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see ``text_statistics``.
    - ``base_failed``: the original text is too short or too repetitive.
    - ``n_removed_lines``, ``n_removed_words`` and ``clean_text``, the text without its host's boilerplate lines.
    - ``kept``: the document passed the base checks and has enough words left after boilerplate removal.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace; blank lines are never removed.
    Documents with identical text, including duplicate rows, count once so that duplicates are not mistaken for
    boilerplate, but all rows are returned. Null text is treated as empty and fails, null hosts are grouped as one
    host, and ids may be null or duplicated. Long texts are not truncated, and empty input gives an empty result.
    """
    content_hash = F.xxhash64(text_or_empty(), host_col)
    texts = docs.select(
        "doc_id",
        content_hash.alias("content"),
        F.xxhash64(host_col).alias("host"),
        "text",
    )
    lines = store(_hash_lines(texts))
    removals = (
        skew_join(lines, _find_boilerplate_lines(lines, thresholds), "line", "doc_id")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("line_no", "words")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        n_words = F.col("n_words")
        n_removed = F.coalesce(total(removal["lines"]["words"]), F.lit(0))
        base_failed = (n_words < thresholds.min_words) | (
            100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        too_few_remaining = n_words - n_removed < F.greatest(
            F.lit(thresholds.min_words), thresholds.min_remaining_share * n_words
        )
        return {
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(
                F.array_size(removal["lines"]), F.lit(0)
            ).cast("long"),
            "n_removed_words": n_removed,
            "clean_text": F.when(removal.isNull(), text_or_empty()).otherwise(
                _remove_lines(removal["lines"]["line_no"])
            ),
            "kept": ~base_failed & ~too_few_remaining,
        }

    stats_col = unique_column_name("statistics", docs)
    docs_with_stats = docs.withColumn(stats_col, text_statistics(text_or_empty()))
    docs_with_stats = docs_with_stats.withColumns(
        {name: F.col(stats_col)[name] for name in STATISTIC_COLUMNS}
    ).drop(stats_col)
    return annotate_documents(
        docs_with_stats, content_hash, removals, build_output_columns
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics for a text, splitting words on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the total code points in words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by repeated 5-grams.
    """

    def compute_statistics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            evaluate_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(STATISTIC_COLUMNS, counts)
            )
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_statistics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts take a fast path because all their n-gram hashes are distinct. The rest sort and compare actual n-grams.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        return total(
            F.transform(
                repeated_starts,
                lambda start, i: F.least(
                    F.lit(REPEAT_WINDOW), F.get(repeated_starts, i + 1) - start
                ),
            )
        )

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(
                    F.sort_array(F.transform(starts, build_entry)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, where ``line`` is a hash of the host and the normalised line."""
    lines = docs.select(
        *ROW_KEY,
        "host",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "raw"),
    )
    collapsed = F.regexp_replace(
        F.lower("raw"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    normalised = F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))
    # Use explode so the expression is evaluated once; a plain column would be recomputed inside the filter.
    lines = lines.withColumn("normal", F.explode(F.array(normalised))).filter(
        F.col("normal") != ""
    )
    n_words = (
        F.octet_length("normal") - F.octet_length(F.replace("normal", F.lit(" "))) + 1
    )
    return lines.select(
        *ROW_KEY,
        "host",
        "line_no",
        F.xxhash64("host", "normal").alias("line"),
        n_words.alias("words"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the line hashes whose per-host document frequency exceeds both the count and share thresholds."""
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    frequent_lines = skew_join(
        store(line_counts.filter(F.col("documents") > thresholds.line_documents)),
        host_counts,
        "host",
        "line",
    )
    return frequent_lines.filter(
        F.col("documents") > thresholds.line_share * F.col("host_documents")
    ).select("line")


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining, lambda line_no: lines[line_no]))

    return evaluate_once(F.split(text_or_empty(), "\n"), join_remaining_lines)
