"""Test URL rules on hand-written cases and classifier accuracy on held-out URLs. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest

from tacit.frames import create_local_df
from tacit.llm.url_filter import (
    BoostingConfig,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.corpora import to_row_multiset, make_random_text, with_dummy_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_urls_df(spark, seed, count):
    rng, rows = random.Random(seed), []
    for n in range(count):
        domain, *path = make_random_text(f"{seed}/{n}", rng.randint(1, 5)).split()
        blocked = rng.random() < 0.4
        if rng.random() < (0.8 if blocked else 0.02):
            domain = "".join(
                rng.choices(
                    string.ascii_lowercase + string.digits, k=rng.randint(10, 18)
                )
            )
        tld = rng.choice(
            ["test", "test", "example"] if blocked else ["example", "invalid"]
        )
        query = "&".join(f"p{k}=1" for k in range(rng.randint(0, 6 if blocked else 2)))
        rows.append(
            {
                "url": f"https://{domain}.{tld}/{'/'.join(path)}?{query}",
                "blocked": blocked,
            }
        )
    return create_local_df(
        spark,
        rows + [{"url": None, "blocked": False}, {"url": "x", "blocked": None}],
        LABELLED_URL_SCHEMA,
    )


def test_model_classifies_held_out_urls_and_rules_override_predictions(spark):
    model = train_url_model(
        make_labelled_urls_df(spark, 1, 1500),
        BoostingConfig(trees=6, depth=3, sample_rows=800),
    )
    held_out_df = with_dummy_columns(
        make_labelled_urls_df(spark, 2, 600),
        "features",
        "prediction",
        "probability",
        "verdict",
    )
    classified_rows = (
        classify_urls(held_out_df, model, {}).dropna(subset="blocked").collect()
    )
    assert sum(
        (row.verdict == "block") == row.blocked for row in classified_rows
    ) > 0.94 * len(classified_rows)
    assert {row.prediction for row in classified_rows} == {"prediction"}
    overridden_df = classify_urls(held_out_df, model, {"test/": "allow"}).filter(
        "rule = 'test/' AND block_score > 0.5"
    )
    assert set(to_row_multiset(overridden_df, "verdict")) == {("allow",)}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://Example.COM/en/1?x=/",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/#x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            "http://a.net/es/" + "x" * 100_000,
            "a.net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    untrained_model = train_url_model(create_local_df(spark, [], LABELLED_URL_SCHEMA))
    urls_df = with_dummy_columns(
        create_local_df(spark, [{"url": case[0]} for case in cases], "url string"),
        "host",
        "rule",
    )
    assert to_row_multiset(
        classify_urls(urls_df, untrained_model),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == Counter(cases)
    assert classify_urls(urls_df.limit(0), untrained_model).collect() == []


def test_model_trained_on_single_class_predicts_that_class(spark):
    labelled_df = create_local_df(
        spark, [{"url": "http://a.example/", "blocked": True}], LABELLED_URL_SCHEMA
    )
    assert (
        classify_urls(
            labelled_df, train_url_model(labelled_df, BoostingConfig(trees=2))
        )
        .first()
        .verdict
        == "block"
    )


def test_lexical_features(spark):
    url = "http://a-1.example/x//y2?p=1&q#z&"
    feature_columns = [
        feature.alias(name) for name, feature in lexical_features().items()
    ]
    row = (
        create_local_df(spark, [{"url": url}], "url string")
        .select(feature_columns)
        .first()
    )
    assert (
        row.length,
        row.path_depth,
        row.host_depth,
        row.host_hyphens,
        row.parameters,
    ) == (len(url), 2, 2, 1, 2)
    assert row.digit_ratio == 3 / len(url)
    assert row.entropy == pytest.approx(
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )
