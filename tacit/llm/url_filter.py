"""URL filtering with hand-written rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.joins import broadcast_or_skew_join, unique_column_name
from tacit.llm.tables import evaluate_once, store, store_with_metrics

ALLOW, BLOCK = "allow", "block"

# Each rule is a host suffix followed by a path prefix.
DEFAULT_URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Pseudocount for additive smoothing, which shrinks the block rate of rare TLDs toward the overall rate.
_SMOOTHING = 20


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters for the URL classifier.

    Attributes:
        trees: Number of boosting rounds.
        depth: Maximum tree depth.
        step: Learning rate.
        sample_rows: Maximum number of labelled URLs to train on, sampled by hash. TLD statistics use all rows.
        seed: Random seed for sampling and candidate splits.
    """

    trees: int = 20
    depth: int = 4
    step: float = 0.2
    sample_rows: int = 100_000
    seed: int = 42


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier.

    Attributes:
        trees: The boosted trees, or ``None`` if there was no training data, in which case every URL scores 0.
        suffixes: One row per TLD (``suffix``), with ``statistics`` holding its fraction of the labelled URLs and its
            smoothed block rate.
        suffix_count: Number of rows in ``suffixes``.
        block_rate: Fraction of all labelled URLs that are blocked, used as the default for unseen TLDs.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    suffix_count: int
    block_rate: float


def train_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train the classifier on ``labelled_urls`` (``url``, boolean ``blocked``).

    Rows with a null in either column are dropped, and the rest are deduplicated. Other columns are ignored.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    examples, metrics = store_with_metrics(
        examples, rows=F.count("*"), rate=F.coalesce(F.avg("label"), F.lit(0.0))
    )
    smoothed_rate = (F.sum("label") + _SMOOTHING * metrics["rate"]) / (
        F.count("*") + _SMOOTHING
    )
    statistics = F.array(F.count("*") / max(1, metrics["rows"]), smoothed_rate).alias(
        "statistics"
    )
    tld_stats, tld_metrics = store_with_metrics(
        examples.groupBy(_extract_tld().alias("suffix")).agg(statistics),
        rows=F.count("*"),
    )
    model = UrlModel(None, tld_stats, tld_metrics["rows"], metrics["rate"])
    if not metrics["rows"]:
        return model

    sample_key = F.xxhash64("url", F.lit(config.seed)) / 2.0**64 + 0.5
    sample = examples.filter(sample_key <= 2 * config.sample_rows / metrics["rows"])
    sample = store(sample.orderBy(sample_key, "label").limit(config.sample_rows))
    estimator = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step,
        seed=config.seed,
    )
    gbt_model = estimator.fit(
        store(_with_features(sample, model, "features").select("features", "label"))
    )
    return UrlModel(gbt_model, tld_stats, tld_metrics["rows"], metrics["rate"])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] = DEFAULT_URL_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of every row in ``pages`` as allowed or blocked.

    Adds these columns, replacing input columns of the same name:

    - ``host``: from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; ``path``: from there up to
      ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    - ``rule``: the longest matching rule, or null. A rule matches if its host is the URL's host or a parent domain,
      and its path is a prefix of the URL's path. Ties go to the rule with the longer host.
    - ``block_score``: the predicted probability that the URL should be blocked. A null URL is scored as empty.
    - ``verdict``: the matching rule's verdict, or else ``block`` if the score is above ``threshold``.

    Rows are classified independently, with no limit on URL length, and empty input returns no rows.
    """
    features_col, probability_col = (
        unique_column_name(prefix, pages) for prefix in ("features", "probability")
    )
    score = F.lit(0.0)
    if model.trees is not None:
        gbt_model = (
            model.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        pages = (
            gbt_model.setPredictionCol("")
            .setRawPredictionCol("")
            .transform(_with_features(pages, model, features_col))
        )
        score = vector_to_array(F.col(probability_col))[1]

    rule = F.lit(None).cast("struct<name: string, verdict: string>")
    rule_matches = []
    for name in sorted(
        rules, key=lambda name: (-len(name), -len(name.partition("/")[0]))
    ):
        host, slash, path = name.partition("/")
        is_match = F.concat(F.lit("."), _extract_host()).endswith(
            f".{host}"
        ) & _extract_url_part(2).startswith(slash + path)
        rule_matches.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(name).alias("name"), F.lit(rules[name]).alias("verdict")
                ),
            )
        )
    rule = F.coalesce(*rule_matches, rule)
    verdict = F.coalesce(
        rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
    )
    columns = {
        "host": _extract_host(),
        "path": _extract_url_part(2),
        "rule": rule["name"],
        "block_score": score,
        "verdict": verdict,
    }
    return pages.withColumns(columns).drop(features_col, probability_col)


def lexical_features() -> dict[str, Column]:
    """Return the lexical features of the ``url`` column by name. The classifier uses them alongside TLD statistics."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(_url_or_empty()),
        "host_length": F.length(_extract_host()),
        "path_depth": count_matches(_extract_url_part(2), "[^/]+"),
        "host_depth": count_matches(_extract_host(), "[^.]+"),
        "host_hyphens": count_matches(_extract_host(), "-"),
        "digit_ratio": digit_ratio(_url_or_empty()),
        "host_digit_ratio": digit_ratio(_extract_host()),
        "entropy": _entropy(_url_or_empty()),
        "host_entropy": _entropy(_extract_host()),
        "parameters": count_matches(_extract_url_part(3), "[^&]+"),
    }


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(_url_or_empty(), _URL_PARTS_PATTERN, group_index)


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_tld() -> Column:
    return F.substring_index(F.substring_index(_extract_host(), ".", -1), ":", 1)


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(value, character)) / F.length(value)
            return acc - evaluate_once(probability, lambda p: p * F.log2(p))

        return F.when(value == "", 0.0).otherwise(
            F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)
        )

    return evaluate_once(text, compute_entropy)


def _with_features(urls: DataFrame, model: UrlModel, output_col: str) -> DataFrame:
    tld_col, stats_col = (
        unique_column_name(prefix, urls) for prefix in ("suffix", "statistics")
    )
    tld_stats = model.suffixes.toDF(tld_col, stats_col)
    urls = broadcast_or_skew_join(
        urls.withColumn(tld_col, _extract_tld()),
        tld_stats,
        model.suffix_count,
        tld_col,
        "url",
        "left",
    )
    lexical_values = F.array(
        *(feature.cast("double") for feature in lexical_features().values())
    )
    feature_values = F.concat(
        lexical_values, F.coalesce(stats_col, F.lit([0.0, model.block_rate]))
    )
    return urls.withColumn(output_col, array_to_vector(feature_values)).drop(
        tld_col, stats_col
    )
