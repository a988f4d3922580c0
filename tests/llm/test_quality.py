"""Test the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

from tacit.llm.quality import STATISTIC_COLUMNS, QualityThresholds, apply_quality_rules
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)

RESULT_COLUMNS = (
    *STATISTIC_COLUMNS,
    "base_failed",
    "n_removed_lines",
    "clean_text",
    "kept",
)


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def normal(line):
    return re.sub("[0-9]+", "0", " ".join(tokenize_words(line.lower())))


def expected(rows, thresholds):
    rows = [(doc_id, text or "", source) for doc_id, text, source in rows]
    texts_by_source_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for _, text, source in rows:
        for line in filter(None, map(normal, text.split("\n"))):
            texts_by_source_line[source, line].add(text)
            texts_by_source[source].add(text)
    for doc_id, text, source in rows:
        words, lines = tokenize_words(text), text.split("\n")
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeated_words = len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        )
        nonblank_lines = [line for line in lines if tokenize_words(line)]
        max_doc_frequency = max(
            thresholds.line_documents,
            thresholds.line_share * len(texts_by_source[source]),
        )
        remaining_lines = [
            line
            for line in lines
            if len(texts_by_source_line[source, normal(line)]) <= max_doc_frequency
        ]
        base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
        is_kept = not base_failed and len(
            tokenize_words("\n".join(remaining_lines))
        ) >= max(10, thresholds.min_remaining_share * len(words))
        stats = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(nonblank_lines) - len(set(nonblank_lines)),
        )
        yield doc_id, *stats, n_repeated_words, base_failed, len(lines) - len(
            remaining_lines
        ), "\n".join(remaining_lines), is_kept


def test_statistics_line_removal_and_verdicts_match_brute_force(spark):
    banner = make_random_text("banner", 40)
    rows = [
        (n, f"Page {n}  of\tthe SITE\n{make_random_text(n, 30)}\n\n{banner}", "hot")
        for n in range(150)
    ]
    rows += [
        (200, f"{banner}\n{make_random_text(200, 12)}", "hot"),
        (201, f"{banner}\n{make_random_text(201, 12)}", "elsewhere"),
    ]
    rows += [
        (300 + n, f"page 7 of the site\n{make_random_text(n, 20)}", None)
        for n in range(4)
    ]
    rows += [(400 + n, make_random_text("copied", 30), "hot") for n in range(20)]
    rows += [(500, "a b c d e " * 3, "x"), (501, "a a a a a a", "x")]
    rows += [(502, "<b>#1</b>\r\n😀\u00a0x\n😀\u00a0x\n \n ", "x")]
    rows += [
        (503, f"{make_random_text(1, 20_000)} {make_random_text(1, 7)}", "x"),
        *((*row, "x") for row in make_edge_case_rows(make_random_text(9, 15))),
    ]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    actual = to_row_multiset(result_df, "doc_id", *RESULT_COLUMNS)
    assert actual == Counter(expected(rows, QualityThresholds()))
    kept_ids = {row[0] for row in actual if row[-1]}
    assert {0, 201, 400} <= kept_ids and not {200, 500, 9001} & kept_ids


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = with_dummy_columns(
        make_documents_df(spark, [(1, make_random_text(1, 20))]),
        "kept",
        "n_words",
        "content",
        "line",
        "_found",
        "a.b",
    )
    row = apply_quality_rules(docs_df).first()
    assert (row.kept, row.n_words, row.content, row["_found"], row["a.b"]) == (
        True,
        20,
        "content",
        "_found",
        "a.b",
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
