"""Test PII detection against Python regexes and disclosure scores against their formula. All data is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tacit.llm.personal_data import DisclosureThresholds, redact_personal_data
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
IDENTIFIERS_ONLY_LIMITS = DisclosureThresholds(generalise=2, remove=2)


def compute_expected_masking(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    masked, cursor = "", 0
    for start, _, kind, end in sorted(spans):
        masked += f"{text[cursor:start]}[{kind.upper()}]" if start >= cursor else ""
        cursor = max(cursor, end)
    return (
        tuple((kind, start, end) for start, _, kind, end in sorted(spans)),
        masked + text[cursor:],
    )


def test_identifiers_match_reference_regexes(spark):
    parts = [
        "a.b@c.de",
        "@",
        "x@y",
        "_",
        "1.2.3.4",
        "256.1.1.1",
        "0000000000001.2.3.4",
        "4111 1111 1111 1111",
        ".",
    ]
    parts += [
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+000000000000",
        "😀",
        "\ufeff",
        " ",
        " ",
        "\n",
        "-",
        "9" * 25,
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(parts, k=12))) for n in range(300)
    ] + make_edge_case_rows("to a@b.co now")
    redacted_rows = redact_personal_data(
        make_documents_df(spark, rows), IDENTIFIERS_ONLY_LIMITS
    ).collect()
    assert Counter(
        (r.doc_id, tuple(span[:3] for span in r.spans), r.clean_text)
        for r in redacted_rows
    ) == Counter(
        (doc_id, *compute_expected_masking(text or "")) for doc_id, text in rows
    )


def test_fully_scans_text_with_long_runs_and_many_identifiers(spark):
    text = f"{'a' * 300_000} {'7' * 300_000} b@{'c.' * 50_000}d " + "é x@y.org " * 5000
    row = redact_personal_data(
        make_documents_df(spark, [(1, text)]), IDENTIFIERS_ONLY_LIMITS
    ).first()
    assert (
        row.clean_text
        == f"{'a' * 300_000} {'7' * 300_000} [EMAIL] " + "é [EMAIL] " * 5000
    )


def test_removes_or_generalises_terms_by_disclosure_score(spark):
    rows = [(n, f"the {make_random_text(n, 10)}") for n in range(96)] + [
        (96, "the Harbourton ferry")
    ]
    rows += [
        (97, "the Quillfeather of Harbourton: q@x.org"),
        (98, "q@x.org, the Harbourton quillfeather once"),
    ]
    rows += [(99, "the hapax z@x.org")] * 2
    # The town appears in three documents, two of which contain the email address; the name always co-occurs with it.
    town_disclosure = 1 + math.log(2 / 3) / math.log(len(rows) / 2)

    def get_changed_texts(thresholds):
        changed_df = redact_personal_data(
            make_documents_df(spark, rows), thresholds
        ).filter("clean_text != text")
        return {row.doc_id: row.clean_text for row in changed_df.collect()}

    assert get_changed_texts(
        DisclosureThresholds(generalise=town_disclosure - 0.001)
    ) == {
        96: "the [NAME] ferry",
        97: "the  of [NAME]: [EMAIL]",
        98: "[EMAIL], the [NAME]  once",
        99: "the hapax [EMAIL]",
    }
    assert (
        get_changed_texts(DisclosureThresholds(generalise=town_disclosure + 0.001))[97]
        == "the  of Harbourton: [EMAIL]"
    )


def test_removes_name_far_from_its_identifier(spark):
    # The message bodies, name and email address are synthetic.
    body = make_random_text("letter", 60)
    rows = [(n, f"{body} {n}") for n in range(20)] + [
        (20 + n, f"q@x.org {body} {n} Quillfeather") for n in range(2)
    ]
    changed_rows = (
        redact_personal_data(make_documents_df(spark, rows))
        .filter("clean_text != text")
        .collect()
    )
    assert {row.doc_id: row.clean_text for row in changed_rows} == {
        20 + n: f"[EMAIL] {body} {n} " for n in range(2)
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_masks_quasi_identifier_in_documents_without_direct_identifier(
    spark, configure, broadcast_rows
):
    # The name and email address are synthetic.
    configure({"spark.tacit.broadcast_rows": broadcast_rows})
    rows = [(n, f"ask {n}") for n in range(200)] + [
        (200 + n, f"Quillfeather q@x.org {n}") for n in range(12)
    ]
    rows += [(doc_id, "ask Quillfeather") for doc_id in (300, 300, None)]
    changed_rows = (
        redact_personal_data(make_documents_df(spark, rows))
        .filter("text like 'ask%' and clean_text != text")
        .collect()
    )
    assert Counter(
        (row.doc_id, row.clean_text, *(span[:3] for span in row.spans))
        for row in changed_rows
    ) == {
        (300, "ask [NAME]", ("generalised", 4, 16)): 2,
        (None, "ask [NAME]", ("generalised", 4, 16)): 1,
    }


def compute_expected_term_spans(rows, thresholds):
    texts = [text or "" for _, text in rows]
    identifiers = [compute_expected_masking(text)[0] for text in texts]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    max_disclosure = defaultdict(float)
    for i, text in enumerate(texts):
        for term in re.findall(r"[^\W_]+", text.lower()):
            docs_by_term[term].add(i)
        for kind, start, end in identifiers[i]:
            docs_by_entity[kind, text[start:end].lower()].add(i)
    for term, term_docs in docs_by_term.items():
        for entity_docs in docs_by_entity.values():
            if len({texts[i] for i in term_docs & entity_docs}) >= thresholds.min_texts:
                disclosure = 1 + math.log(
                    len(term_docs & entity_docs) / len(term_docs)
                ) / math.log(len(texts) / len(entity_docs))
                max_disclosure[term] = max(max_disclosure[term], disclosure)
    for (doc_id, _), text, spans in zip(rows, texts, identifiers):
        for match in re.finditer(r"[^\W_]+", text):
            is_outside_identifiers = all(
                match.end() <= start or end <= match.start() for _, start, end in spans
            )
            if (
                is_outside_identifiers
                and (disclosure := max_disclosure[match[0].lower()])
                >= thresholds.generalise
            ):
                yield doc_id, (
                    "removed" if disclosure >= thresholds.remove else "generalised"
                ), *match.span()


@pytest.mark.parametrize(
    "limits",
    [
        DisclosureThresholds(),
        DisclosureThresholds(generalise=0.6, remove=1, min_texts=1),
    ],
)
def test_quasi_identifier_spans_match_brute_force(spark, limits):
    # All names and addresses are synthetic.
    rng, rows = random.Random(2), make_edge_case_rows("Name1 wrote to p1@x.org")
    for n in range(400):
        people = rng.sample(range(40), rng.choice([0, 0, 1, 4]))
        parts = [f"p{p}@x.org" for p in people if rng.random() < 0.8] + [
            f"Name{p}" for p in people
        ]
        parts += [
            make_random_text(n, 20),
            *(["10.0.0.1", "Gateway"] if n % 3 == 0 else []),
        ]
        rows.append((n, " ".join(rng.sample(parts, len(parts)))))
    rows += [(500 + n, text) for n, (_, text) in enumerate(rows[-30:])]
    # Unrelated email addresses separate a name from its own address, and one text has the name only inside the address.
    rows += [
        (600 + n, f"marlow@x.org a{n}@x.org Marlow b{n}@x.org") for n in range(2)
    ] + [(602, "marlow@x.org")]
    rows += [
        (700 + n, " ".join(f"Member{m} m{m}@x.org" for m in range(n, 150)))
        for n in range(3)
    ]
    redacted_rows = redact_personal_data(
        make_documents_df(spark, rows), limits
    ).collect()
    actual = Counter(
        (row.doc_id, *span[:3]) for row in redacted_rows for span in row.spans
    )
    expected = Counter(compute_expected_term_spans(rows, limits))
    assert {kind for _, kind, _, _ in expected} == {"generalised", "removed"}
    assert {
        span: count for span, count in actual.items() if span[1] not in REFERENCE_RULES
    } == expected


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    row = redact_personal_data(
        with_dummy_columns(
            make_documents_df(spark, [(1, "at 10.0.0.1")]),
            "spans",
            "row",
            "kind",
            "content",
        )
    ).first()
    assert (row.spans[0][:3], row.clean_text, row.row, row.kind) == (
        ("ip", 3, 11),
        "at [IP]",
        "row",
        "kind",
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []
