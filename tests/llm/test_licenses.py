"""Test the license scan's filtered join against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter

import pytest

from tacit.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from tacit.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected(text, containment):
    words, notices = tokenize_words(text), set()
    tokenized_phrases = [
        (tokenize_words(phrase), label) for phrase, label in LICENSE_PHRASES.items()
    ]
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for tokens, label in tokenized_phrases
        if words[start : start + len(tokens)] == tokens
    ]
    for label, notice, required_text in LICENSE_TEMPLATES:
        template_words = set(tokenize_words(notice))
        required_words = set(tokenize_words(required_text))
        stride = next(2**n for n in range(10) if 2**n >= len(tokenize_words(notice)))
        for start in range(0, len(words), stride):
            shared_words = template_words.intersection(
                words[start : start + 2 * stride]
            )
            if (
                len(shared_words) / len(template_words) >= containment
                and required_words <= shared_words
            ):
                notices.add(
                    (
                        start,
                        min(start + 2 * stride, len(words)),
                        label,
                        len(shared_words) / len(template_words),
                    )
                )
    return len(words), tuple(phrase_matches), tuple(sorted(notices))


@pytest.mark.parametrize("containment", [0.9, 0.6])
def test_phrases_and_blocks_match_brute_force(spark, containment):
    rng = random.Random(1)
    license_words = " ".join(template.text for template in LICENSE_TEMPLATES).split()
    notices = [
        apply_random_edits(template.text, n, num_edits)
        for n, template in enumerate(LICENSE_TEMPLATES)
        for num_edits in (0, 1, 2)
    ]
    texts = [
        f"{make_random_text(n, n)} {notice} {make_random_text(-n, 9)}"
        for n, notice in enumerate(notices)
    ]
    texts += [" ".join(rng.choices(license_words, k=150)) for _ in range(20)]
    texts += [
        "CC_BY cc-by-cc by MIT",
        "License; ÉCC by mit\u00a0license",
        f"{make_random_text(1, 20_000)} Apache\nLICENSE",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows("the MIT license")]
    actual = scan_licenses(
        make_documents_df(spark, rows), containment=containment
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.phrases)),
            tuple(map(tuple, row.notices)),
        )
        for row in actual
    ) == Counter(
        (doc_id, *compute_expected(text, containment)) for doc_id, text in rows
    )


def test_labels_notices_and_distinguishes_similar_licenses(spark):
    bsd, gpl = (
        next(t.text for t in LICENSE_TEMPLATES if t.label == label)
        for label in ("bsd", "gpl")
    )
    wrapped_bsd = bsd.replace(" ", "\n * ").replace("binary", "object")
    rows = [
        (1, wrapped_bsd),
        (2, gpl),
        (3, "CC BY-NC 4.0"),
        (4, make_random_text(1, 99)),
    ]
    actual = (
        scan_licenses(
            with_dummy_columns(make_documents_df(spark, rows), "labels", "row", "score")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == [
        ["bsd"],
        ["gpl"],
        ["cc-by", "cc-by-nc"],
        [],
    ]
    assert [round(row.score, 2) for row in actual] == [0.95, 1, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
